WITH matched AS (SELECT * FROM reviews JOIN games USING (appid) WHERE sentiment_compound IS NOT NULL),
by_name AS (SELECT game_name, {{exact_mean}} AS mean FROM matched GROUP BY game_name),
by_genre AS (SELECT genre, {{exact_mean}} AS mean FROM matched WHERE genre IS NOT NULL GROUP BY genre)
SELECT count(*) AS total_reviews, avg(if(sentiment_label = 'positive', 1, 0)) AS positive_rate,
       nullif(corr(playtime_at_review_minutes, sentiment_compound), 'NaN') AS playtime_corr,
       avg(((sentiment_label = 'positive') = voted_up)::INT)
           FILTER (sentiment_label IN ('positive', 'negative')) AS agreement_rate,
       count(DISTINCT games.appid) AS games_compared, count(DISTINCT genre) AS genres_compared,
       count(game_name) / nullif(games_compared, 0) AS reviews_per_game,
       (SELECT game_name FROM by_name ORDER BY mean DESC, game_name LIMIT 1) AS best_game,
       (SELECT max(mean) FROM by_name) AS best_mean,
       (SELECT game_name FROM by_name ORDER BY mean, game_name LIMIT 1) AS worst_game,
       (SELECT min(mean) FROM by_name) AS worst_mean,
       (SELECT genre FROM by_genre ORDER BY mean DESC, genre LIMIT 1) AS best_genre
FROM reviews LEFT JOIN games USING (appid)
