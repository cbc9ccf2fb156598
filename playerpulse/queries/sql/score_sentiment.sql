WITH unscored AS (SELECT arrival_no AS row_key, * FROM incoming_reviews),
{{scored}}
SELECT arrival_no, review_id, sentiment_compound, sentiment_label FROM scored
