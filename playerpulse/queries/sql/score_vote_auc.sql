WITH ranked AS (
    SELECT appid, voted_up,
           rank() OVER (PARTITION BY appid ORDER BY sentiment_compound)
               + (count(*) OVER (PARTITION BY appid, sentiment_compound) - 1) / 2 AS in_game,
           rank() OVER (ORDER BY sentiment_compound)
               + (count(*) OVER (PARTITION BY sentiment_compound) - 1) / 2 AS overall
    FROM reviews WHERE sentiment_compound IS NOT NULL AND voted_up IS NOT NULL
)
SELECT grouping(appid) = 1 AS all_games, appid, count(*) FILTER (voted_up) AS n_up,
       count(*) FILTER (NOT voted_up) AS n_down,
       (if(grouping(appid) = 1, sum(overall) FILTER (voted_up), sum(in_game) FILTER (voted_up)) - n_up * (n_up + 1) / 2)
           / nullif(n_up * n_down, 0) AS auc
FROM ranked GROUP BY ROLLUP (appid) HAVING grouping(appid) = 1 OR appid IS NOT NULL
