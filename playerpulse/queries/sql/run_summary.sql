WITH {{accounted}}
SELECT run_id, coalesce(sum(fetched), 0)::BIGINT AS total_fetched, coalesce(sum(inserted), 0)::BIGINT AS total_inserted,
       count(*) FILTER (status <> 'failed') AS games_processed, count(*) FILTER (status = 'failed') AS games_failed
FROM (SELECT DISTINCT run_id FROM review_pages) LEFT JOIN accounted USING (run_id) GROUP BY run_id
