WITH latest AS (
    SELECT * FROM incoming_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_no DESC) = 1
),
differences AS (
    SELECT review_id, l.review_text IS DISTINCT FROM r.review_text AS in_text,
           l.voted_up IS DISTINCT FROM r.voted_up AS in_vote,
           l.votes_up IS DISTINCT FROM r.votes_up AS in_helpful, l.appid IS DISTINCT FROM r.appid AS in_game
    FROM latest AS l JOIN reviews AS r USING (review_id)
)
SELECT appid, count(*) AS n_reviews, count(*) - count(in_text) AS n_missing,
       count(*) FILTER (NOT (in_text OR in_vote OR in_helpful OR in_game)) AS n_same,
       count(*) FILTER (in_text) AS text_changed, count(*) FILTER (in_vote) AS vote_changed,
       count(*) FILTER (in_helpful) AS helpful_changed, count(*) FILTER (in_game) AS game_changed
FROM latest LEFT JOIN differences USING (review_id) GROUP BY appid
