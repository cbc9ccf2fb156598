SELECT CASE grouping(genre, appid, review_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'game' WHEN 3 THEN 'genre' ELSE 'all' END AS grain,
       genre, appid, review_month, count(*) AS n_reviews, count(DISTINCT appid) AS n_games,
       avg(sentiment_compound) AS avg_sentiment, avg(voted_up::INT) AS up_rate
FROM (SELECT *, date_trunc('month', timestamp_created)::DATE AS review_month FROM reviews JOIN games USING (appid))
GROUP BY ROLLUP (genre, appid, review_month)
