WITH unscored AS (
    SELECT review_id AS row_key, review_text, sentiment_compound AS old_score, sentiment_label AS old_label FROM reviews
),
{{scored}}
SELECT old_label, sentiment_label AS new_label, count(*) AS n_reviews, avg(old_score) AS old_mean,
       avg(sentiment_compound) AS new_mean, avg(abs(sentiment_compound - old_score)) AS mean_abs_shift
FROM scored GROUP BY ALL
