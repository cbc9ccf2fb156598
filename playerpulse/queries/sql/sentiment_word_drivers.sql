WITH uses AS (
    SELECT appid, review_id, lower(unnest({{tokens}})) AS token FROM reviews
    WHERE appid IS NOT NULL AND language = 'english'
),
pulls AS (
    SELECT appid, if(valence > 0, 'up', 'down') AS direction, token, count(*) AS occurrences,
           count(DISTINCT review_id) AS n_reviews, sum(valence::DECIMAL(18, 9)) AS pull
    FROM uses JOIN lexicon USING (token) WHERE kind = 'word' AND valence <> 0 GROUP BY ALL
)
SELECT appid, direction,
       row_number() OVER (PARTITION BY appid, direction ORDER BY abs(pull) DESC, token)::INT AS word_rank,
       token, occurrences, n_reviews, pull::DOUBLE AS pull
FROM pulls QUALIFY word_rank <= 10
