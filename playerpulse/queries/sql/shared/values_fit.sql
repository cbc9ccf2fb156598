(coalesce(length(language), 0) <= 20
 AND coalesce(playtime_at_review_minutes, 0) BETWEEN -2147483648 AND 2147483647
 AND coalesce(votes_up, 0) BETWEEN -2147483648 AND 2147483647)
