WITH needed AS (
    SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS ok FROM feed_responses
    QUALIFY count(*) FILTER (ok) OVER (PARTITION BY appid, request_cursor ORDER BY attempt) = ok::INT
)
SELECT attempt, count(*) AS requests, count(*) FILTER (ok) AS successes, count(*) - count(http_status) AS timeouts,
       count(*) FILTER (http_status >= 400) AS error_statuses,
       count(*) FILTER (http_status < 400 AND NOT ok) AS invalid_bodies, avg(ok::INT) AS success_rate
FROM needed GROUP BY attempt
