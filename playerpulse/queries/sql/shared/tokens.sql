list_transform(
    regexp_extract_all(review_text, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+'),
    lambda piece: CASE
        WHEN length(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) < 3 THEN piece
        ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
    END)
