WITH {{accounted}}
SELECT * FROM accounted
