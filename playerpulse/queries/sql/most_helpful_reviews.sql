SELECT appid, game_name, sentiment_label,
       row_number() OVER (same_label ORDER BY votes_up DESC, review_id)::INT AS helpful_rank,
       review_id, votes_up, votes_up / sum(votes_up) OVER same_label AS helpful_share, review_text
FROM reviews JOIN games USING (appid) WHERE sentiment_label IN ('positive', 'neutral', 'negative') AND votes_up >= 1
WINDOW same_label AS (PARTITION BY appid, sentiment_label) QUALIFY helpful_rank <= 3
