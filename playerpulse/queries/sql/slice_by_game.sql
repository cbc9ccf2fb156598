SELECT game_name, date_trunc('month', timestamp_created)::DATE AS review_month, sentiment_label, count(*) AS n_reviews,
       count(*) FILTER (voted_up) AS n_up, avg(sentiment_compound) AS avg_sentiment,
       avg(playtime_at_review_minutes) AS avg_playtime_minutes
FROM reviews JOIN games USING (appid) WHERE game_name IN ('Zephrax Arena', 'Oxbellow Farmstead') GROUP BY ALL
