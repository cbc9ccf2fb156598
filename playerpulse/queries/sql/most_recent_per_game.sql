WITH {{first_rows}}
SELECT appid,
       row_number() OVER (PARTITION BY appid ORDER BY timestamp_created DESC NULLS LAST, review_id DESC)::INT
           AS recency_rank,
       review_id, timestamp_created, voted_up, review_text
FROM first_rows WHERE appid IS NOT NULL QUALIFY recency_rank <= 100
