SELECT game_name,
       coalesce(list_max([1::BIGINT << n FOR n IN range(31) IF 1::BIGINT << n <= playtime_at_review_minutes]), 0)
           AS minutes_from,
       least(floor(sentiment_compound::DECIMAL(5, 4) * 10), 9)::INT AS score_bin,
       count(*) AS n_reviews, count(*) FILTER (voted_up) AS n_up
FROM reviews JOIN games USING (appid)
WHERE playtime_at_review_minutes IS NOT NULL AND sentiment_compound IS NOT NULL GROUP BY 1, 2, 3
