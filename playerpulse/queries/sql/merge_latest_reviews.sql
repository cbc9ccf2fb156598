WITH {{checked}},
latest AS (
    SELECT * FROM checked WHERE valid QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no DESC) = 1
)
SELECT review_id, appid, review_text, voted_up, votes_up, sentiment_compound, 'unchanged' AS outcome
FROM reviews ANTI JOIN latest USING (review_id)
UNION ALL
SELECT review_id, appid, review_text, voted_up, votes_up::INT, NULL, 'inserted'
FROM latest ANTI JOIN reviews USING (review_id)
UNION ALL
SELECT review_id, r.appid, l.review_text, l.voted_up, l.votes_up::INT,
       if(l.review_text IS DISTINCT FROM r.review_text, NULL, sentiment_compound),
       if(l.review_text IS DISTINCT FROM r.review_text OR l.voted_up IS DISTINCT FROM r.voted_up
          OR l.votes_up IS DISTINCT FROM r.votes_up, 'updated', 'unchanged')
FROM reviews AS r JOIN latest AS l USING (review_id)
