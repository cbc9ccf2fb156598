{{kept_landed}},
{{loaded}},
accounted AS (
    SELECT run_id, appid, coalesce(outcomes.status, 'empty') AS status, coalesce(outcomes.fetched, 0) AS fetched,
           coalesce(n, 0) AS inserted,
           if(outcomes.status = 'failed', 0, coalesce(outcomes.fetched, 0) - inserted) AS skipped
    FROM (SELECT appid, unnest((SELECT list(DISTINCT run_id) FROM review_pages)) AS run_id FROM tracked)
    LEFT JOIN outcomes USING (run_id, appid)
    LEFT JOIN (SELECT run_id, appid, count(*) AS n FROM added GROUP BY ALL) USING (run_id, appid)
)
