SELECT gl_string, count(*) FILTER (WHERE is_current) AS current_versions
FROM ({{load_account_dimension}})
GROUP BY gl_string
HAVING count(*) FILTER (WHERE is_current) > 1
