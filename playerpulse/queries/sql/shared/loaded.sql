-- From "kept" pages to the "outcomes" of each run and game, and the reviews "added".
tracked AS (SELECT appid, min(game_order) AS game_order FROM game_catalogue GROUP BY appid),
fetched_rows AS (
    SELECT run_id, appid, game_order, page_no, kind, entries.*
    FROM kept JOIN tracked USING (appid) LEFT JOIN entries ON entries.page_key = kept.page_key AND reason IS NULL
),
outcomes AS (
    SELECT run_id, appid, if(bool_or(kind = 'fatal'), 0, count(review_id)) AS fetched,
           CASE WHEN bool_or(kind = 'fatal' OR NOT {{values_fit}}) THEN 'failed'
                WHEN bool_or(kind = 'failed') THEN 'fetch_error'
                WHEN count(review_id) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM fetched_rows GROUP BY run_id, appid
),
added AS (
    SELECT review_id, appid, review_text, language, voted_up, playtime_at_review_minutes, votes_up, timestamp_created,
           run_id
    FROM fetched_rows JOIN outcomes USING (run_id, appid)
    WHERE status <> 'failed' AND review_id IS NOT NULL AND review_id NOT IN (SELECT review_id FROM reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY run_id, game_order, page_no, pos) = 1
)
