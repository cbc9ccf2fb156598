bodies AS (SELECT DISTINCT concat_ws('/', run_id, appid, page_no) AS page_key, * FROM review_pages),
{{decoded}}
