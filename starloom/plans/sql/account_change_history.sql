SELECT gl_string, effective_start_datetime AS changed_at,
       lag(account_type) OVER w AS old_account_type, account_type AS new_account_type,
       lag(rollup_group) OVER w AS old_rollup_group, rollup_group AS new_rollup_group
FROM ({{_account_versions}})
WINDOW w AS (PARTITION BY gl_string ORDER BY effective_start_datetime)
QUALIFY lag(effective_start_datetime) OVER w IS NOT NULL
