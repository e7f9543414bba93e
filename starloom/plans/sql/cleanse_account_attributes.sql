SELECT record_id, batch_no, gl_string,
       coalesce(replace(account_name, '-', '00'), 'unknown') AS account_name,
       coalesce(replace(account_type, '-', '00'), 'unknown') AS account_type,
       coalesce(replace(rollup_group, '-', '00'), 'unknown') AS rollup_group
FROM ({{_account_records}})
