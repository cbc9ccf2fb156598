WITH uses AS (SELECT language, review_id, lower(unnest({{tokens}})) AS token FROM reviews)
SELECT language, count(DISTINCT review_id) AS n_reviews, count(*) AS n_tokens,
       count(*) FILTER (kind = 'word') AS n_hits,
       count(DISTINCT token) AS distinct_tokens,
       n_reviews - count(DISTINCT review_id) FILTER (kind = 'word') AS reviews_without_hit,
       n_hits / n_tokens AS hit_rate
FROM uses LEFT JOIN lexicon USING (token) GROUP BY language
