WITH means AS (
    SELECT game_name, {{exact_mean}} AS avg_sentiment, count(sentiment_compound) AS n_scored
    FROM reviews JOIN games USING (appid) GROUP BY game_name
)
SELECT 'highest' AS side, * FROM means WHERE avg_sentiment = (SELECT max(avg_sentiment) FROM means)
UNION ALL
SELECT 'lowest', * FROM means WHERE avg_sentiment = (SELECT min(avg_sentiment) FROM means)
