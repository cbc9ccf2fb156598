WITH {{landed}},
objects AS (
    SELECT run_id, '' AS prefix, item FROM entries JOIN bodies USING (page_key)
    UNION ALL
    SELECT run_id, 'author.', item -> '$.author' FROM entries JOIN bodies USING (page_key)
),
keys AS (SELECT *, unnest(json_keys(item)) AS name FROM objects),
typed AS (SELECT run_id, prefix || name AS field, json_type(item, '$."' || name || '"') AS sql_type FROM keys),
counted AS (SELECT run_id, field, {{json_name}} AS json_type, count(*) AS n_entries FROM typed GROUP BY ALL)
SELECT counted.*, n_entries / n AS entry_share, min(run_id) OVER (PARTITION BY field, json_type) AS first_run_id
FROM counted JOIN (SELECT run_id, count(*) AS n FROM objects WHERE prefix = '' GROUP BY ALL) USING (run_id)
