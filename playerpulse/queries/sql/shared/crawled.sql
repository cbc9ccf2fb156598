-- Every request of a crawl without quota, one page after another, as "crawled". Needs WITH RECURSIVE.
bodies AS (
    SELECT concat_ws('/', appid, request_cursor) AS page_key, *, NULL AS error FROM feed_responses
    WHERE attempt <= 3 AND http_status < 400 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY appid, request_cursor ORDER BY attempt) = 1
),
{{decoded}},
walk AS (
    SELECT DISTINCT appid, '*' AS request_cursor, ['*'] AS asked, 0::BIGINT AS parsed_before FROM game_catalogue
    UNION ALL
    SELECT appid, next_cursor, list_append(asked, next_cursor), parsed_before + n_parsed
    FROM walk JOIN classified USING (appid, request_cursor)
    WHERE kind = 'full' AND NOT list_contains(asked, next_cursor)
),
crawled AS (
    SELECT appid, len(asked)::INT AS page_no, request_cursor, coalesce(attempt, 3) AS attempts, body, page_key,
           coalesce(kind, 'failed') AS kind, coalesce(n_entries, 0) AS n_entries, parsed_before
    FROM walk LEFT JOIN classified USING (appid, request_cursor)
)
