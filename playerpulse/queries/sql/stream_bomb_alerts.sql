WITH {{first_rows}},
windows AS (
    SELECT appid, voted_up,
           time_bucket(INTERVAL 6 HOURS, timestamp_created) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM first_rows WHERE appid IS NOT NULL AND timestamp_created IS NOT NULL AND voted_up IS NOT NULL
)
SELECT appid, window_start, count(*) AS n_votes, count(*) FILTER (NOT voted_up) AS n_down,
       n_down / n_votes AS down_share
FROM windows GROUP BY appid, window_start HAVING n_down >= 5 AND 4 * n_down >= 3 * n_votes
