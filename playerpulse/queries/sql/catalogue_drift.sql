WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS times FROM game_catalogue
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY game_order) = 1
),
compared AS (
    SELECT appid, unnest([
        if(stored.appid IS NULL, 'not_stored', NULL),
        if(times IS NULL, 'no_longer_listed', NULL),
        if(times > 1, 'listed_twice', NULL),
        if(stored.game_name <> listed.game_name, 'renamed', NULL),
        if(stored.appid = listed.appid AND stored.genre IS DISTINCT FROM listed.genre, 'other_genre', NULL)
    ]) AS finding,
    stored.game_name AS stored_name, listed.game_name AS listed_name,
    stored.genre AS stored_genre, listed.genre AS listed_genre
    FROM games AS stored FULL JOIN listed USING (appid)
)
SELECT * FROM compared WHERE finding IS NOT NULL
