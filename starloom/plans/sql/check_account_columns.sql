WITH r AS ({{_account_records}})
SELECT 'gl_string' AS column_name, count(*) FILTER (WHERE gl_string IS NULL) AS null_count,
       count(*) FILTER (WHERE length(gl_string) > 50) AS over_length_count,
       CAST(max(length(gl_string)) AS INTEGER) AS max_length FROM r
UNION ALL SELECT 'account_name', count(*) FILTER (WHERE account_name IS NULL),
       count(*) FILTER (WHERE length(account_name) > 255), max(length(account_name)) FROM r
UNION ALL SELECT 'normal_side', count(*) FILTER (WHERE normal_side IS NULL),
       count(*) FILTER (WHERE length(normal_side) > 1), max(length(normal_side)) FROM r
UNION ALL SELECT 'owner_email', count(*) FILTER (WHERE owner_email IS NULL),
       count(*) FILTER (WHERE length(owner_email) > 255), max(length(owner_email)) FROM r
UNION ALL SELECT 'account_type', count(*) FILTER (WHERE account_type IS NULL),
       count(*) FILTER (WHERE length(account_type) > 50), max(length(account_type)) FROM r
UNION ALL SELECT 'rollup_group', count(*) FILTER (WHERE rollup_group IS NULL),
       count(*) FILTER (WHERE length(rollup_group) > 100), max(length(rollup_group)) FROM r
