SELECT review_id, appid, timestamp_created, sentiment_compound, voted_up, review_text
FROM reviews JOIN games USING (appid)
WHERE game_name = 'Zephrax Arena' AND sentiment_label = 'negative'
  AND timestamp_created >= '2024-03-01' AND timestamp_created < '2024-07-01'
