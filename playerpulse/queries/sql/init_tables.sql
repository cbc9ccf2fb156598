SELECT appid, date_trunc('month', timestamp_created)::DATE AS review_month, game_name, count(*) AS n_reviews,
       count(sentiment_label) AS n_labelled, min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM reviews LEFT JOIN games USING (appid) GROUP BY ALL
