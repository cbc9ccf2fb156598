SELECT arrival_no, review_id, {{blank}} AS is_blank FROM incoming_reviews
