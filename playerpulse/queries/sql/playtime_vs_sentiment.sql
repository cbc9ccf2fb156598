SELECT review_id, game_name, playtime_at_review_minutes, sentiment_compound
FROM reviews JOIN games USING (appid) WHERE playtime_at_review_minutes IS NOT NULL AND sentiment_compound IS NOT NULL
