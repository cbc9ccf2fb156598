"""DuckDB reference implementations of the exact corpus queries, used in tests."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words), 2)), lambda n: concat_ws(' ', words[n], words[n + 1])))
               AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

URL_VERDICTS_SQL = r"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites (verdict, site, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
host_words AS (
    SELECT unnest(['ads', 'adserver', 'adult', 'bets', 'betting', 'casino', 'malware', 'phishing', 'pills', 'porn',
                   'spam', 'viagra', 'warez', 'xxx']) AS word
),
endings AS (SELECT unnest(['apk', 'dmg', 'exe', 'msi']) AS ending),
matches AS (
    SELECT page_id, true AS is_site, site || folder AS name, verdict
    FROM located JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    UNION ALL
    SELECT page_id, false, '*^' || word || '^* *', 'block'
    FROM located JOIN host_words ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    UNION ALL
    SELECT page_id, false, '* *.' || ending, 'block' FROM located JOIN endings ON ends_with(lower(path), '.' || ending)
)
SELECT page_id, host, path, if(is_site, name, NULL) AS rule, coalesce(matches.verdict, 'allow') AS verdict,
       if(is_site, NULL, name) AS pattern
FROM located LEFT JOIN matches USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY is_site DESC, length(name) DESC, name DESC) = 1
"""
