WITH {{landed}}
SELECT run_id, appid, page_no, pos::INT AS pos,
       if(id_type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), id_text, 'unknown') AS raw_id, reason
FROM entries JOIN bodies USING (page_key) WHERE reason IS NOT NULL
