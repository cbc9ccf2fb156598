WITH used AS (
    SELECT *, count(*) FILTER (voted_up) OVER () AS ups, count(*) FILTER (NOT voted_up) OVER () AS downs
    FROM reviews WHERE language = 'english' AND voted_up IS NOT NULL
),
mentions AS (SELECT DISTINCT review_id, voted_up, ups, downs, unnest({{words}}) AS word FROM used),
leanings AS (
    SELECT word, count(*) FILTER (voted_up) AS n_up, count(*) FILTER (NOT voted_up) AS n_down,
           ln((n_up + 1) / (ups - n_up + 1)) - ln((n_down + 1) / (downs - n_down + 1)) AS log_odds
    FROM mentions GROUP BY word, ups, downs HAVING count(*) >= 10
)
SELECT leanings.*, valence AS known_valence,
       CASE WHEN valence IS NULL THEN 'new' WHEN valence * log_odds < 0 THEN 'conflict' ELSE 'known' END AS finding
FROM leanings LEFT JOIN lexicon ON token = word AND kind = 'word'
