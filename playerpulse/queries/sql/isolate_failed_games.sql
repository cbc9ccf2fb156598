WITH {{checked}},
passed AS (SELECT * FROM checked QUALIFY bool_and(valid) OVER (PARTITION BY batch_id, appid)),
added AS (SELECT min(arrival_no) AS arrival_no FROM passed ANTI JOIN reviews USING (review_id) GROUP BY review_id)
SELECT batch_id, appid, count(*) AS n_rows, count(*) FILTER (NOT valid) AS n_invalid,
       if(n_invalid > 0, 'failed', 'loaded') AS status, count(added.arrival_no) AS inserted
FROM checked LEFT JOIN added USING (arrival_no) GROUP BY batch_id, appid
