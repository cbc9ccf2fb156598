WITH RECURSIVE {{crawled}}
SELECT appid, count(*) AS requests, sum(attempts)::BIGINT AS attempts, sum(n_entries)::BIGINT AS entries,
       coalesce(max(kind) FILTER (kind <> 'full'), 'loop') AS stop_reason
FROM crawled GROUP BY appid
