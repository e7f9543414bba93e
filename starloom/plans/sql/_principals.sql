SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY db_name, principal_id) AS rn FROM db_principals)
WHERE rn = 1
