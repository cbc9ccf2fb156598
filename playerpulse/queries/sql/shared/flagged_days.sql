days AS (
    SELECT appid, timestamp_created::DATE AS review_day, count(*) AS n_reviews, count(*) FILTER (NOT voted_up) AS n_down
    FROM reviews WHERE appid IS NOT NULL AND timestamp_created IS NOT NULL GROUP BY ALL
),
tested AS (SELECT * FROM days QUALIFY n_down >= 5 AND review_day - min(review_day) OVER (PARTITION BY appid) >= 28),
baselines AS (
    SELECT today.appid, today.review_day, today.n_reviews, today.n_down,
           avg(coalesce(days.n_down, 0)) AS baseline_mean, stddev_pop(coalesce(days.n_down, 0)) AS baseline_sd
    FROM (SELECT *, review_day - unnest(range(1, 29))::INT AS earlier_day FROM tested) AS today
    LEFT JOIN days ON days.appid = today.appid AND days.review_day = earlier_day
    GROUP BY ALL
),
flagged AS (
    SELECT *, (n_down - baseline_mean) / greatest(baseline_sd, 1) AS z_score FROM baselines WHERE round(z_score, 12) > 3
)
