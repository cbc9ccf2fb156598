WITH RECURSIVE {{crawled}},
kept AS (SELECT 1 AS run_id, * FROM crawled WHERE parsed_before < 100),
{{loaded}},
described AS (
    SELECT appid, count(review_id) FILTER ({{blank}}) AS n_blank,
           CASE WHEN bool_or(kind = 'fatal') THEN 'fatal_page'
                WHEN max(length(language)) > 20 THEN 'language_too_long'
                WHEN bool_or(playtime_at_review_minutes NOT BETWEEN -2147483648 AND 2147483647)
                    THEN 'playtime_out_of_range'
                WHEN bool_or(votes_up NOT BETWEEN -2147483648 AND 2147483647) THEN 'votes_out_of_range'
                WHEN bool_or(kind = 'failed') THEN 'request_failed' END AS cause
    FROM fetched_rows GROUP BY appid
),
rejected AS (SELECT appid, count(reason) AS n_malformed FROM kept LEFT JOIN entries USING (page_key) GROUP BY appid)
SELECT appid, status, cause, fetched, if(cause = 'fatal_page', 0, n_malformed) AS malformed,
       if(cause = 'fatal_page', 0, fetched - n_blank) AS scored, if(cause = 'fatal_page', 0, n_blank) AS blank,
       coalesce(n_added, 0) AS inserted, if(status = 'failed', 0, fetched - inserted) AS skipped
FROM outcomes JOIN described USING (appid) JOIN rejected USING (appid)
LEFT JOIN (SELECT appid, count(*) AS n_added FROM added GROUP BY appid) USING (appid)
