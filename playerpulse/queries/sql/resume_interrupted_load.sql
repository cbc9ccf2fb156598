WITH {{checked}},
added AS (
    SELECT arrival_no FROM checked ANTI JOIN reviews USING (review_id) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY batch_id, arrival_no) = 1
)
SELECT batch_id, count(*) AS received, count(*) FILTER (NOT valid) AS invalid, count(added.arrival_no) AS inserted,
       received - invalid - inserted AS skipped,
       ((SELECT count(*) FROM reviews) + sum(inserted) OVER (ORDER BY batch_id))::BIGINT AS store_rows
FROM checked LEFT JOIN added USING (arrival_no) GROUP BY batch_id
