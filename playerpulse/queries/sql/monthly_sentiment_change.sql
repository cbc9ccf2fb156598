WITH months AS (
    SELECT appid, date_trunc('month', timestamp_created)::DATE AS review_month, count(*) AS n,
           sum(round(sentiment_compound * 10000)) AS units, avg(sentiment_compound) AS mean
    FROM reviews WHERE appid IS NOT NULL AND timestamp_created IS NOT NULL
        AND sentiment_compound IS NOT NULL GROUP BY ALL
)
SELECT cur.appid, cur.review_month, cur.n AS n_scored, cur.mean AS avg_sentiment, past.mean AS previous_avg,
       (cur.units * past.n - past.units * cur.n) / (10000 * cur.n * past.n) AS delta,
       if(delta IS NULL, NULL, rank() OVER (PARTITION BY cur.review_month ORDER BY delta NULLS LAST))::INT AS fall_rank
FROM months AS cur
LEFT JOIN months AS past ON past.appid = cur.appid AND past.review_month + INTERVAL 1 MONTH = cur.review_month
