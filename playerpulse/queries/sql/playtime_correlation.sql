WITH pairs AS (
    SELECT appid, playtime_at_review_minutes AS x, sentiment_compound AS y FROM reviews WHERE x + y IS NOT NULL
)
SELECT grouping(appid) = 1 AS all_games, appid, count(*) AS n_pairs,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(correlation IS NULL, NULL, 60 * regr_slope(y, x)) AS slope_per_hour
FROM pairs GROUP BY ROLLUP (appid) HAVING grouping(appid) = 1 OR appid IS NOT NULL
