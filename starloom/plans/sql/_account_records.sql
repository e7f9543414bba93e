SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM account_extracts)
WHERE rn = 1
