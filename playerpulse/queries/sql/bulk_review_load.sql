WITH english AS (
    SELECT *, review_id IS NOT NULL AND {{values_fit}}
              AND (appid IS NULL OR appid IN (SELECT appid FROM games UNION SELECT appid FROM game_catalogue)) AS valid
    FROM incoming_reviews WHERE language = 'english'
),
passed AS (SELECT * FROM english QUALIFY bool_and(valid) OVER (PARTITION BY batch_id, appid)),
unscored AS (
    SELECT review_id AS row_key, * FROM passed ANTI JOIN reviews USING (review_id)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no) = 1
),
{{scored}}
SELECT review_id, appid, review_text, language, voted_up, playtime_at_review_minutes::INT AS playtime_at_review_minutes,
       votes_up::INT AS votes_up, timestamp_created, sentiment_compound, sentiment_label
FROM scored
