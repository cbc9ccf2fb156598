SELECT * FROM game_catalogue QUALIFY row_number() OVER (PARTITION BY appid ORDER BY game_order) = 1
