WITH {{checked}},
unscored AS (
    SELECT review_id AS row_key, * FROM checked ANTI JOIN reviews USING (review_id) WHERE valid AND language = 'english'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no) = 1
),
{{scored}}
SELECT review_id, arrival_no, appid, timestamp_created, sentiment_compound, sentiment_label FROM scored
