WITH {{kept_landed}},
{{loaded}},
fatal_pages AS (SELECT * FROM kept JOIN tracked USING (appid) WHERE kind = 'fatal'),
readable AS (SELECT * FROM fetched_rows ANTI JOIN fatal_pages USING (run_id, appid)),
offenders AS (
    SELECT run_id, appid, page_no, pos, NULL::BIGINT AS review_id,
           CASE WHEN json_type(body) <> 'OBJECT' THEN 'body_not_object'
                WHEN pos IS NULL THEN 'reviews_not_array' ELSE 'entry_not_object' END AS cause
    FROM fatal_pages LEFT JOIN (SELECT * FROM elements WHERE json_type(item) <> 'OBJECT') USING (page_key)
    UNION ALL
    SELECT run_id, appid, page_no, pos, review_id, unnest([
        if(length(language) > 20, 'language_too_long', NULL),
        if(playtime_at_review_minutes NOT BETWEEN -2147483648 AND 2147483647, 'playtime_out_of_range', NULL),
        if(votes_up NOT BETWEEN -2147483648 AND 2147483647, 'votes_out_of_range', NULL)])
    FROM readable
),
lost AS (
    SELECT run_id, appid, count(DISTINCT review_id) AS n_lost
    FROM readable ANTI JOIN reviews USING (review_id) ANTI JOIN added USING (review_id) GROUP BY ALL
)
SELECT run_id, appid, cause, count(*) OVER same_cause AS n_offenders, page_no, pos::INT AS pos, review_id,
       fetched AS held_back, coalesce(n_lost, 0) AS never_stored
FROM offenders JOIN outcomes USING (run_id, appid) LEFT JOIN lost USING (run_id, appid)
WHERE cause IS NOT NULL
WINDOW same_cause AS (PARTITION BY run_id, appid, cause)
QUALIFY row_number() OVER (same_cause ORDER BY page_no, pos) = 1
