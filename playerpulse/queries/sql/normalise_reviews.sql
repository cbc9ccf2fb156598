WITH {{landed}}
SELECT run_id, appid, page_no, pos::INT AS pos, review_id, review_text, language, voted_up,
       playtime_at_review_minutes, votes_up, timestamp_created
FROM entries JOIN bodies USING (page_key) WHERE reason IS NULL
