WITH joined AS (SELECT * EXCLUDE (appid), reviews.appid FROM reviews FULL JOIN games ON reviews.appid = games.appid)
SELECT grouping(game_name) = 1 AS all_games, game_name, count(review_id) AS total_reviews,
       avg(sentiment_compound) AS avg_sentiment, avg(playtime_at_review_minutes) AS avg_playtime_minutes,
       count(DISTINCT appid) AS games_analyzed,
       count(DISTINCT (game_name, date_trunc('month', timestamp_created))) FILTER (appid IS NOT NULL) AS trend_points,
       count(DISTINCT (game_name, sentiment_label)) FILTER (appid IS NOT NULL) AS label_bars,
       count(appid + playtime_at_review_minutes + sentiment_compound) AS scatter_points,
       count(appid) FILTER (voted_up AND sentiment_label IN ('positive', 'neutral', 'negative')) AS matrix_upvotes
FROM joined GROUP BY ROLLUP (game_name) HAVING grouping(game_name) = 1 OR game_name IS NOT NULL
