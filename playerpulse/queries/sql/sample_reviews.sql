SELECT review_id, game_name, left(review_text, 70) AS snippet, sentiment_compound, sentiment_label
FROM reviews JOIN games USING (appid) ORDER BY md5('42:' || review_id), review_id LIMIT 5
