WITH rules AS (
    SELECT *, unnest([
        if(review_id IS NULL, 'null_id', NULL),
        if(appid IS NOT NULL AND game_name IS NULL, 'unknown_game', NULL),
        if(length(language) > 20, 'language_too_long', NULL),
        if(playtime_at_review_minutes NOT BETWEEN -2147483648 AND 2147483647, 'playtime_out_of_range', NULL),
        if(votes_up NOT BETWEEN -2147483648 AND 2147483647, 'votes_out_of_range', NULL)]) AS violation
    FROM incoming_reviews LEFT JOIN games USING (appid)
)
SELECT arrival_no, violation, review_id, appid FROM rules WHERE violation IS NOT NULL
