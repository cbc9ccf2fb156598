SELECT review_id, appid, game_name, if(voted_up, 'blame_with_up_vote', 'praise_with_down_vote') AS kind,
       sentiment_compound,
       rank() OVER (PARTITION BY appid, voted_up ORDER BY abs(sentiment_compound) DESC)::INT AS strength_rank,
       left(review_text, 70) AS snippet
FROM reviews JOIN games USING (appid)
WHERE (sentiment_compound >= 0.5 AND NOT voted_up) OR (sentiment_compound <= -0.5 AND voted_up)
