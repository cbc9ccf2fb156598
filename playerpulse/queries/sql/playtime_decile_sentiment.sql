WITH placed AS (
    SELECT *, playtime_at_review_minutes AS minutes,
           1 + 10 * (rank() OVER (PARTITION BY appid ORDER BY minutes) - 1)
               // count(*) OVER (PARTITION BY appid) AS decile
    FROM reviews WHERE appid IS NOT NULL AND minutes IS NOT NULL AND sentiment_compound IS NOT NULL
)
SELECT appid, decile::INT AS decile, count(*) AS n_reviews, min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       avg(sentiment_compound) AS avg_sentiment, avg(voted_up::INT) AS up_rate
FROM placed GROUP BY ALL
