SELECT account_key, gl_string, account_name, normal_side, owner_email, account_type, rollup_group,
       effective_start_datetime, effective_end_datetime, is_current, last_updated_datetime,
       load_datetime
FROM ({{_account_versions}}) v, ({{_latest_batch}}) lb
WHERE v.next_batch = lb.k
