SELECT game_name, count(*) AS total, {{rounded_mean}} AS avg_sentiment,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (sentiment_label = 'negative') AS negative
FROM reviews JOIN games USING (appid) GROUP BY game_name ORDER BY avg_sentiment DESC NULLS FIRST
