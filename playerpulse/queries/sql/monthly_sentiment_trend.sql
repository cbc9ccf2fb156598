SELECT game_name, date_trunc('month', timestamp_created)::DATE AS review_month, count(*) AS n_reviews,
       avg(sentiment_compound) AS avg_sentiment
FROM reviews JOIN games USING (appid) GROUP BY ALL
