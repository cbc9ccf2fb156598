SELECT arrival_no, review_id, appid, language, review_text FROM incoming_reviews WHERE language = 'english'
