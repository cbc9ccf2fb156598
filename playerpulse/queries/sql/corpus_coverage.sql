SELECT count(DISTINCT appid) AS games_compared, count(DISTINCT genre) AS genres_compared,
       count(*) / nullif(games_compared, 0) AS reviews_per_game
FROM reviews JOIN games USING (appid)
