WITH {{kept_landed}},
{{loaded}},
unscored AS (SELECT review_id AS row_key, * FROM added),
{{scored}}
SELECT * EXCLUDE (run_id) REPLACE (playtime_at_review_minutes::INT AS playtime_at_review_minutes,
           votes_up::INT AS votes_up),
       run_id
FROM scored
