WITH {{first_rows}}
SELECT appid, timestamp_created::DATE AS review_day, count(*) AS n_reviews, count(*) FILTER (voted_up) AS n_up,
       count(*) FILTER (NOT voted_up) AS n_down,
       count(*) FILTER (fetched_at - timestamp_created > INTERVAL 48 HOURS) AS n_late
FROM first_rows WHERE appid IS NOT NULL AND timestamp_created IS NOT NULL GROUP BY ALL
