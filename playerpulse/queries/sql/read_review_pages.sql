WITH RECURSIVE {{crawled}}
SELECT appid, page_no, request_cursor, attempts, body,
       if(kind = 'failed', 'no usable answer in 3 attempts', NULL) AS error
FROM crawled WHERE parsed_before < 100
