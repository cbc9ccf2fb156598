checked AS (
    SELECT *, review_id IS NOT NULL AND (appid IS NULL OR appid IN (SELECT appid FROM games))
               AND {{values_fit}} AS valid
    FROM incoming_reviews
)
