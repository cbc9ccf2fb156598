SELECT CASE WHEN abs(sentiment_compound) < 0.05 THEN 'neutral'
            WHEN abs(sentiment_compound) < 0.5 THEN 'moderate' ELSE 'extreme' END AS band,
       count(*) AS n_reviews, count(*) FILTER (sign(sentiment_compound) = if(voted_up, 1, -1)) AS n_agree,
       n_agree / n_reviews AS agreement_rate
FROM reviews WHERE sentiment_compound IS NOT NULL AND voted_up IS NOT NULL GROUP BY band
