SELECT gl_string, account_key, account_name, normal_side, owner_email, account_type, rollup_group
FROM ({{_account_versions}})
WHERE effective_start_datetime <= TIMESTAMP '2026-01-01 00:00:00'
  AND TIMESTAMP '2026-01-01 00:00:00' < effective_end_datetime
