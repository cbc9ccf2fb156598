first_rows AS (
    SELECT * FROM incoming_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no) = 1
)
