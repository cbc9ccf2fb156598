WITH issues AS (
    SELECT review_id, unnest([
        if(sentiment_label IS DISTINCT FROM {{label}}, 'label_mismatch', NULL),
        if(sentiment_compound IS NOT NULL AND {{blank}}, 'blank_but_scored', NULL),
        if(sentiment_compound IS NULL AND NOT ({{blank}}), 'text_but_unscored', NULL),
        if(appid IS NULL, 'no_game', NULL),
        if(timestamp_created > ingested_at, 'created_after_ingest', NULL)]) AS issue, appid
    FROM reviews
)
SELECT * FROM issues WHERE issue IS NOT NULL
