NOT coalesce(regexp_matches(review_text, '[^\pZ\x09-\x0d\x1c-\x1f\x85]'), false)
