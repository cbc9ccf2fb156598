WITH {{first_rows}},
unscored AS (SELECT review_id AS row_key, * FROM first_rows JOIN games USING (appid) WHERE language = 'english'),
{{scored}}
SELECT game_name, count(*) AS total, avg(sentiment_compound) AS avg_sentiment,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (sentiment_label = 'negative') AS negative
FROM scored GROUP BY game_name
