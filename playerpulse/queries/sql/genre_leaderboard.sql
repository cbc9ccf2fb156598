WITH per_game AS (
    SELECT appid, game_name, genre, count(*) AS n_reviews, {{exact_mean}} AS avg_sentiment,
           count(*) FILTER (voted_up) / count(*) AS up_rate
    FROM reviews JOIN games USING (appid) WHERE sentiment_compound IS NOT NULL AND voted_up IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY genre ORDER BY avg_sentiment DESC)::INT AS score_rank,
       rank() OVER (PARTITION BY genre ORDER BY up_rate DESC)::INT AS vote_rank,
       avg_sentiment - sum(avg_sentiment * n_reviews) OVER same_genre / sum(n_reviews) OVER same_genre AS gap_to_genre
FROM per_game WINDOW same_genre AS (PARTITION BY genre)
