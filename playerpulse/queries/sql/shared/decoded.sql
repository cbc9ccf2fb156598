-- From "bodies", with a unique page_key, body and error, to "elements", "entries" and "classified" pages.
documents_of_pages AS MATERIALIZED (
    SELECT *, CASE WHEN error IS NULL AND json_valid(body) THEN body::JSON END AS doc FROM bodies
),
element_lists AS (SELECT page_key, json_extract(doc, '$.reviews[*]') AS items FROM documents_of_pages),
elements AS MATERIALIZED (
    SELECT page_key, generate_subscripts(items, 1) - 1 AS pos, coalesce(unnest(items), 'null'::JSON) AS item
    FROM element_lists
),
fields AS (
    SELECT page_key, pos, item,
           json_type(item, '$.recommendationid') AS id_type, item ->> '$.recommendationid' AS id_text,
           json_type(item, '$.timestamp_created') AS time_type, item ->> '$.timestamp_created' AS time_text,
           CASE WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN time_text::DOUBLE END AS seconds,
           CASE WHEN id_type = 'DOUBLE' THEN try_cast(trunc(id_text::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *') THEN try_cast(id_text AS BIGINT) END AS review_id,
           CASE WHEN json_exists(item, '$.review') THEN item ->> '$.review' ELSE '' END AS review_text,
           CASE WHEN json_exists(item, '$.language') THEN item ->> '$.language' ELSE '' END AS language,
           try_cast(item ->> '$.voted_up' AS BOOLEAN) AS voted_up,
           try_cast(item ->> '$.author.playtime_at_review' AS BIGINT) AS playtime_at_review_minutes,
           CASE WHEN json_exists(item, '$.votes_up')
               THEN try_cast(item ->> '$.votes_up' AS BIGINT) ELSE 0 END AS votes_up
    FROM elements WHERE json_type(item) = 'OBJECT'
),
entries AS MATERIALIZED (
    SELECT *,
           CASE WHEN seconds <> 0 AND abs(seconds) < 1e12
               THEN make_timestamp((seconds * 1e6)::BIGINT) END AS timestamp_created,
           CASE WHEN time_type <> 'NULL' AND time_text <> ''
                     AND NOT coalesce(seconds >= -62135596800 AND seconds < 253402300800, false) THEN 'bad_timestamp'
                WHEN review_id IS NULL THEN 'bad_id'
                WHEN json_type(item, '$.author') <> 'OBJECT' THEN 'bad_author'
                WHEN json_type(item, '$.review') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(item, '$.language') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(item, '$.voted_up') NOT IN ('NULL', 'BOOLEAN')
                  OR json_type(item, '$.votes_up') NOT IN ('NULL', 'BIGINT', if(votes_up IS NULL, '', 'UBIGINT'))
                  OR json_type(item, '$.author.playtime_at_review')
                     NOT IN ('NULL', 'BIGINT', if(playtime_at_review_minutes IS NULL, '', 'UBIGINT')) THEN 'bad_field'
           END AS reason
    FROM fields
),
page_counts AS (
    SELECT page_key, count(*) AS n_elements, count(entries.pos) AS n_objects,
           count(entries.pos) - count(reason) AS n_good
    FROM elements LEFT JOIN entries USING (page_key, pos) GROUP BY page_key
),
classified AS MATERIALIZED (
    SELECT documents_of_pages.* EXCLUDE (doc),
           CASE WHEN json_type(doc, '$.cursor') = 'VARCHAR' THEN nullif(doc ->> '$.cursor', '') END AS next_cursor,
           CASE WHEN doc IS NULL THEN 'failed'
                WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '$.reviews') NOT IN ('NULL', 'ARRAY')
                  OR n_objects < n_elements THEN 'fatal'
                WHEN n_elements IS NULL THEN 'empty'
                WHEN n_elements < 100 THEN 'short'
                WHEN next_cursor IS NULL THEN 'no_cursor'
                ELSE 'full' END AS kind,
           if(kind = 'fatal', 0, coalesce(n_elements, 0))::INT AS n_entries,
           if(kind = 'fatal', 0, coalesce(n_good, 0))::INT AS n_parsed
    FROM documents_of_pages LEFT JOIN page_counts USING (page_key)
)
