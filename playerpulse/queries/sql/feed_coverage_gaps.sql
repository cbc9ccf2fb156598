WITH {{landed}},
spans AS (
    SELECT run_id, appid, n_elements::INT AS n_entries, min(timestamp_created) AS oldest,
           max(timestamp_created) AS newest
    FROM entries JOIN bodies USING (page_key) JOIN page_counts USING (page_key)
    WHERE page_no = 1 AND seconds BETWEEN 1 AND 253402300799 GROUP BY ALL
),
seen AS (
    SELECT *, greatest(
        (SELECT max(timestamp_created) FROM reviews WHERE reviews.appid = spans.appid),
        (SELECT max(newest) FROM spans AS past
            WHERE past.appid = spans.appid AND past.run_id < spans.run_id)) AS seen_until
    FROM spans
)
SELECT *, coalesce(n_entries >= 100 AND oldest > seen_until, false) AS has_gap FROM seen
