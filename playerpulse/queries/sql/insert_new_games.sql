SELECT *, false AS is_new FROM games
UNION ALL
SELECT appid, game_name, genre, true FROM game_catalogue ANTI JOIN games USING (appid)
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY game_order) = 1
