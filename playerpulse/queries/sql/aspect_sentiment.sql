WITH aspects (aspect, keywords) AS (
    VALUES ('performance', ['framerate', 'stutter', 'loading']), ('online', ['server', 'matchmaking', 'netcode']),
           ('cheating', ['anticheat', 'aimbot', 'exploit']), ('price', ['price', 'refund', 'paywall']),
           ('story', ['story', 'ending', 'dialogue']), ('controls', ['camera', 'controller', 'keybinding'])
),
sentences AS (
    SELECT appid, review_id,
           unnest(string_split(regexp_replace(review_text, '([.!?])[\pZ\x09-\x0d\x1c-\x1f\x85]', '\1' || chr(10), 'g'),
                               chr(10))) AS review_text
    FROM reviews WHERE appid IS NOT NULL AND language = 'english'
),
unscored AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, appid, review_id, aspect, review_text
    FROM (SELECT *, {{words}} AS used FROM sentences) JOIN aspects ON list_has_any(used, keywords)
),
{{scored}}
SELECT appid, aspect, count(*) AS n_sentences, count(DISTINCT review_id) AS n_reviews,
       count(*) FILTER (sentiment_label = 'positive') AS n_positive,
       count(*) FILTER (sentiment_label = 'negative') AS n_negative, {{exact_mean}} AS avg_sentiment
FROM scored GROUP BY appid, aspect
