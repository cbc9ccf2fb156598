WITH {{flagged_days}},
gaps AS (SELECT *, review_day - lag(review_day) OVER (PARTITION BY appid ORDER BY review_day) AS gap FROM flagged),
numbered AS (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY appid ORDER BY review_day) AS episode FROM gaps),
episodes AS (
    SELECT appid, min(review_day) AS first_day, max(review_day) AS last_day, count(*) AS flagged_days
    FROM numbered GROUP BY appid, episode
),
placed AS (
    SELECT *, coalesce(timestamp_created::DATE BETWEEN first_day AND last_day, false) AS inside
    FROM episodes JOIN reviews USING (appid)
)
SELECT appid, first_day, last_day, flagged_days, count(*) FILTER (inside) AS n_reviews,
       count(*) FILTER (inside AND NOT voted_up) AS n_down, avg(sentiment_compound) FILTER (inside) AS avg_inside,
       avg(sentiment_compound) FILTER (NOT inside) AS avg_without, avg(sentiment_compound) AS avg_overall
FROM placed GROUP BY ALL
