WITH loaded AS (
    SELECT *, ingested_at::DATE AS ingest_day,
           (epoch_us(ingested_at) - epoch_us(timestamp_created)) / 3.6e9 AS lag_hours
    FROM reviews WHERE ingested_at IS NOT NULL
)
SELECT ingest_day, count(*) OVER same_day AS n_added, median(lag_hours) OVER same_day AS median_lag_hours,
       count(*) FILTER (lag_hours > 48) OVER same_day AS n_late, count(*) OVER so_far AS total_reviews,
       count(DISTINCT appid) OVER so_far AS games_analyzed, avg(sentiment_compound) OVER so_far AS avg_sentiment
FROM loaded WINDOW same_day AS (PARTITION BY ingest_day), so_far AS (ORDER BY ingest_day)
QUALIFY row_number() OVER same_day = 1
