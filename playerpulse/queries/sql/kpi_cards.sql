SELECT count(*) AS total_reviews, avg(sentiment_compound) AS avg_sentiment,
       avg(playtime_at_review_minutes) AS avg_playtime_minutes, count(DISTINCT appid) AS games_analyzed
FROM reviews
