SELECT review_id, sentiment_compound, {{label}} AS sentiment_label FROM reviews
