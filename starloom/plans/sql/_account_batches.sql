SELECT batch_no, extracted_at AS load_ts, gl_string,
       coalesce(account_name, 'unknown') AS account_name,
       coalesce(normal_side, 'unknown') AS normal_side,
       coalesce(owner_email, 'unknown') AS owner_email,
       coalesce(account_type, 'unknown') AS account_type,
       coalesce(rollup_group, 'unknown') AS rollup_group
FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, gl_string ORDER BY record_id DESC) AS rn
      FROM account_extracts WHERE gl_string IS NOT NULL)
WHERE rn = 1
