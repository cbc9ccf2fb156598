WITH compared AS (
    SELECT arrival_no, review_id, appid, lag(arrival_no) OVER history AS previous_arrival_no,
           review_text IS DISTINCT FROM lag(review_text) OVER history AS text_changed,
           lag(voted_up) OVER history AS old_vote, voted_up AS new_vote
    FROM incoming_reviews WHERE review_id IS NOT NULL WINDOW history AS (PARTITION BY review_id ORDER BY arrival_no)
)
SELECT arrival_no, review_id, appid, previous_arrival_no,
       row_number() OVER (PARTITION BY review_id ORDER BY arrival_no)::INT AS edit_no, text_changed, old_vote, new_vote
FROM compared WHERE previous_arrival_no IS NOT NULL AND (text_changed OR old_vote IS DISTINCT FROM new_vote)
