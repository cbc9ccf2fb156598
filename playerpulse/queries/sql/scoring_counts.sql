SELECT batch_id, appid, count(*) FILTER (NOT ({{blank}})) AS scored, count(*) FILTER ({{blank}}) AS skipped
FROM incoming_reviews GROUP BY ALL
