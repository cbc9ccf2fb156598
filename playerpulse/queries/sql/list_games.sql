SELECT appid, game_name, genre FROM games ORDER BY appid
