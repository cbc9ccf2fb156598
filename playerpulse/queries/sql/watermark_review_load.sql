WITH used AS (SELECT * FROM incoming_reviews WHERE review_id IS NOT NULL AND appid IS NOT NULL),
marks AS (
    SELECT *, greatest(
        (SELECT max(timestamp_created) FROM reviews WHERE reviews.appid = g.appid),
        (SELECT max(timestamp_created) FROM used
            WHERE used.appid = g.appid AND used.batch_id < g.batch_id)) AS mark_before
    FROM (SELECT DISTINCT batch_id, appid FROM used) AS g
),
decided AS (
    SELECT *, timestamp_created IS NOT NULL AND (mark_before IS NULL OR timestamp_created > mark_before) AS taken
    FROM used JOIN marks USING (batch_id, appid)
),
known AS (SELECT review_id FROM reviews UNION SELECT review_id FROM decided WHERE taken)
SELECT batch_id, appid, mark_before, count(*) FILTER (taken) AS n_taken, count(*) FILTER (NOT taken) AS n_passed,
       count(DISTINCT decided.review_id) FILTER (known.review_id IS NULL) AS n_missed,
       greatest(mark_before, max(timestamp_created) FILTER (taken)) AS mark_after
FROM decided LEFT JOIN known USING (review_id) GROUP BY batch_id, appid, mark_before
