list_transform(regexp_extract_all(review_text, '\pL+'), lambda run: lower(run))
