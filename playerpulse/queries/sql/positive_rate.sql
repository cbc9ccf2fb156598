SELECT count(*) AS total_reviews, avg(if(sentiment_label = 'positive', 1, 0)) AS positive_rate FROM reviews
