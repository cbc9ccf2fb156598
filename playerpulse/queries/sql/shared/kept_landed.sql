{{landed}},
kept AS (
    SELECT * FROM classified
    WINDOW earlier AS (PARTITION BY run_id, appid ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(bool_and(kind = 'full') OVER earlier AND sum(n_parsed) OVER earlier < 100, true)
)
