SELECT game_name, count(*) FILTER (voted_up AND sentiment_label = 'positive') AS positive,
       count(*) FILTER (voted_up AND sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (voted_up AND sentiment_label = 'negative') AS negative
FROM reviews JOIN games USING (appid) GROUP BY game_name
