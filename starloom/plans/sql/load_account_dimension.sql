SELECT account_key, gl_string, account_name, normal_side, owner_email, account_type, rollup_group,
       effective_start_datetime, effective_end_datetime, is_current, last_updated_datetime,
       load_datetime
FROM ({{_account_versions}})
UNION ALL
SELECT -1, 'unknown', 'unknown', 'unknown', 'unknown', 'unknown', 'unknown',
       TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true,
       TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '1900-01-01 00:00:00'
