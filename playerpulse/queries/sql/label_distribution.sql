SELECT game_name, sentiment_label, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY game_name) AS label_share
FROM reviews JOIN games USING (appid) GROUP BY game_name, sentiment_label
