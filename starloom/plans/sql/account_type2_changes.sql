WITH v AS ({{_account_versions}}), lb AS ({{_latest_batch}})
SELECT old.account_key AS old_account_key, new.gl_string, new.account_name, new.normal_side,
       new.owner_email, new.account_type, new.rollup_group
FROM v old JOIN v new ON new.gl_string = old.gl_string AND new.start_batch = old.next_batch, lb
WHERE old.next_batch = lb.k
