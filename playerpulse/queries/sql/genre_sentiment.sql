SELECT genre, count(DISTINCT appid) AS n_games, count(*) AS n_reviews, avg(sentiment_compound) AS avg_sentiment,
       avg(if(sentiment_label = 'positive', 1, 0)) AS positive_rate
FROM reviews JOIN games USING (appid) GROUP BY genre
