WITH {{kept_landed}}
SELECT run_id, appid, page_no, kind, n_entries, n_parsed FROM kept
