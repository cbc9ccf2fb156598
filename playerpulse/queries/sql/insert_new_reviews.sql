WITH {{checked}}
SELECT review_id, appid, review_text, voted_up, votes_up, timestamp_created, sentiment_compound, false AS is_new
FROM reviews
UNION ALL
SELECT review_id, appid, review_text, voted_up, votes_up::INT, timestamp_created, NULL, true
FROM checked ANTI JOIN reviews USING (review_id) WHERE valid
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no) = 1
