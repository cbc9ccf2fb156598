WITH RECURSIVE {{crawled}},
kept AS (SELECT 1 AS run_id, * FROM crawled WHERE parsed_before < 100),
{{loaded}},
unscored AS (SELECT review_id AS row_key, * EXCLUDE (run_id) FROM added),
{{scored}}
SELECT * REPLACE (playtime_at_review_minutes::INT AS playtime_at_review_minutes, votes_up::INT AS votes_up) FROM scored
