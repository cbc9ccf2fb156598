WITH used AS (
    SELECT appid, timestamp_created::DATE AS review_day, sentiment_compound AS score FROM reviews
    WHERE appid IS NOT NULL AND review_day IS NOT NULL AND score IS NOT NULL
)
SELECT appid, review_day, count(*) OVER same_day AS n_day, avg(score) OVER same_day AS avg_day,
       count(*) OVER recent AS n_30d, avg(score) OVER recent AS avg_30d,
       avg(score) OVER (PARTITION BY appid ORDER BY review_day) AS avg_to_date
FROM used
WINDOW same_day AS (PARTITION BY appid, review_day),
       recent AS (PARTITION BY appid ORDER BY review_day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER same_day = 1
