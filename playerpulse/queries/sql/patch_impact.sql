SELECT patch_id, p.appid, released_at,
       count(sentiment_compound) FILTER (timestamp_created < released_at) AS n_before,
       count(sentiment_compound) FILTER (timestamp_created >= released_at) AS n_after,
       avg(sentiment_compound) FILTER (timestamp_created < released_at) AS avg_before,
       avg(sentiment_compound) FILTER (timestamp_created >= released_at) AS avg_after, avg_after - avg_before AS delta
FROM (SELECT DISTINCT * FROM game_patches WHERE released_at IS NOT NULL) AS p
LEFT JOIN reviews AS r ON r.appid = p.appid
    AND timestamp_created >= released_at - INTERVAL 14 DAYS AND timestamp_created < released_at + INTERVAL 14 DAYS
GROUP BY patch_id, p.appid, released_at
