WITH {{flagged_days}}
SELECT * FROM flagged
