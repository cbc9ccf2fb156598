WITH texts AS (SELECT {{words}} AS words FROM reviews WHERE language = 'english' AND sentiment_label = 'negative'),
phrases AS (SELECT unnest([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS phrase FROM texts)
SELECT phrase, count(*) AS count_estimate, sum(count(*)) OVER ()::BIGINT AS total_phrases
FROM phrases GROUP BY phrase QUALIFY count_estimate * 1000 >= total_phrases
