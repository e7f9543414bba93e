SELECT gl_string, count(*) AS versions,
       count(DISTINCT (account_name, normal_side, owner_email)) AS type1_variants
FROM ({{load_account_dimension}})
GROUP BY gl_string
HAVING count(DISTINCT (account_name, normal_side, owner_email)) > 1
