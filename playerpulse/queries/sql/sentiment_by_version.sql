WITH releases AS (
    SELECT * FROM game_patches WHERE released_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, released_at ORDER BY patch_id DESC) = 1
)
SELECT r.appid, patch_id, patch_name, released_at, count(*) AS n_reviews, avg(sentiment_compound) AS avg_sentiment,
       avg(voted_up::INT) AS up_rate
FROM reviews AS r ASOF LEFT JOIN releases AS p ON r.appid = p.appid AND timestamp_created >= released_at
WHERE r.appid IS NOT NULL AND timestamp_created IS NOT NULL GROUP BY ALL
