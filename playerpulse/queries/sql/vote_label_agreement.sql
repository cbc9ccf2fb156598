SELECT voted_up, sentiment_label, count(*) AS count
FROM reviews GROUP BY ALL ORDER BY voted_up DESC NULLS FIRST, count DESC
