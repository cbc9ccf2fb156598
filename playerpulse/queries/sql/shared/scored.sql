-- From "unscored", with a unique row_key and review_text, to "scored", which adds the score and the label.
token_lists AS (SELECT row_key, {{tokens}} AS pieces FROM unscored),
token_rows AS (SELECT row_key, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM token_lists),
rated AS (
    SELECT token_rows.*, kind, valence,
           regexp_matches(piece, '\p{Lu}') AND NOT regexp_matches(piece, '[\p{Ll}\p{Lt}]') AS shouted,
           CASE kind WHEN 'modifier' THEN valence ELSE 0 END AS boost,
           CASE kind WHEN 'negator' THEN valence ELSE 1 END AS factor
    FROM token_rows LEFT JOIN lexicon ON token = lower(piece)
),
in_context AS (
    SELECT row_key, kind, place,
           valence + CASE WHEN shouted AND NOT bool_and(shouted) OVER whole THEN 0.733 * sign(valence) ELSE 0 END AS v0,
           lag(boost, 1, 0) OVER ordered AS b1, lag(factor, 1, 1) OVER ordered AS f1,
           lag(boost, 2, 0) OVER ordered AS b2, lag(factor, 2, 1) OVER ordered AS f2,
           lag(boost, 3, 0) OVER ordered AS b3, lag(factor, 3, 1) OVER ordered AS f3,
           min(place) FILTER (lower(piece) = 'but') OVER whole AS contrast
    FROM rated
    WINDOW whole AS (PARTITION BY row_key), ordered AS (PARTITION BY row_key ORDER BY place)
),
adjusted AS (
    SELECT row_key,
           v0 * f1 + b1 * sign(v0) AS v1,
           v1 * f2 + 0.95 * b2 * sign(v1) AS v2,
           v2 * f3 + 0.9 * b3 * sign(v2) AS v3,
           v3 * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS v
    FROM in_context WHERE kind = 'word'
),
sums AS (SELECT row_key, sum(v::DECIMAL(30, 12))::DOUBLE AS s FROM adjusted GROUP BY row_key),
emphasised AS (
    SELECT unscored.*,
           len(regexp_extract_all(review_text, '\?')) AS questions,
           coalesce(s + sign(s) * (0.292 * least(4, len(regexp_extract_all(review_text, '!')))
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END), 0) AS strength
    FROM unscored LEFT JOIN sums USING (row_key)
),
scored AS (
    SELECT * EXCLUDE (row_key, questions, strength),
           CASE WHEN NOT ({{blank}}) THEN round(strength / sqrt(strength * strength + 15), 4) END AS sentiment_compound,
           {{label}} AS sentiment_label
    FROM emphasised
)
