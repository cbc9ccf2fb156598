WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS n, count(*) OVER () - n AS m
    FROM reviews WHERE appid IS NOT NULL AND language = 'english' AND sentiment_label = 'negative'
),
mentions AS (SELECT DISTINCT appid, n, m, review_id, unnest({{words}}) AS word FROM used),
lifts AS (
    SELECT appid, word, count(*) AS n_reviews,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS n_elsewhere,
           (n_reviews * (m + 1)) / (n * (n_elsewhere + 1)) AS lift
    FROM mentions GROUP BY appid, word, n, m
)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY lift DESC, word)::INT AS term_rank, * EXCLUDE (appid)
FROM lifts WHERE n_reviews >= 5 QUALIFY term_rank <= 10
