WITH used AS (SELECT sentiment_compound::DECIMAL(5, 4) * 100 AS pct, voted_up FROM reviews WHERE voted_up IS NOT NULL)
SELECT t::INT AS threshold_pct, count(*) FILTER (pct > 0) AS n_positive,
       (SELECT count(pct) FROM used) - count(pct) AS n_neutral, count(*) FILTER (pct < 0) AS n_negative,
       count(*) FILTER ((pct > 0) = voted_up) AS n_agree, n_agree / nullif(count(pct), 0) AS agreement_rate
FROM range(5, 100, 5) AS thresholds(t) LEFT JOIN used ON abs(pct) >= t GROUP BY t
