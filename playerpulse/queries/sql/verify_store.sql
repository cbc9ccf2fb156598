SELECT 'games' AS section, rank() OVER (ORDER BY appid)::INT AS sort_rank, appid, game_name, genre,
       NULL::BOOLEAN AS voted_up, NULL::VARCHAR AS sentiment_label, NULL::BIGINT AS total, NULL::DOUBLE AS avg_sentiment
FROM games
UNION ALL
SELECT 'summary', rank() OVER (ORDER BY {{rounded_mean}} DESC NULLS FIRST)::INT, NULL, game_name, NULL, NULL, NULL,
       count(*), {{rounded_mean}}
FROM reviews JOIN games USING (appid) GROUP BY game_name
UNION ALL
SELECT 'agreement', rank() OVER (ORDER BY voted_up DESC NULLS FIRST, count(*) DESC)::INT, NULL, NULL, NULL,
       voted_up, sentiment_label, count(*), NULL
FROM reviews GROUP BY voted_up, sentiment_label
