CASE WHEN sentiment_compound >= 0.05 THEN 'positive'
     WHEN sentiment_compound <= -0.05 THEN 'negative'
     WHEN sentiment_compound IS NOT NULL THEN 'neutral' END
