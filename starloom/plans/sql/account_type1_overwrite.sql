WITH v AS ({{_account_versions}}), lb AS ({{_latest_batch}}),
m AS ({{_account_appearances}})
SELECT v.account_key, v.gl_string, v.account_name, v.normal_side, v.owner_email, v.account_type,
       v.rollup_group, v.effective_start_datetime,
       CASE WHEN v.next_batch = lb.k THEN TIMESTAMP '9999-12-31 00:00:00'
            ELSE v.effective_end_datetime END AS effective_end_datetime,
       v.next_batch IS NULL OR v.next_batch = lb.k AS is_current,
       lb.t AS last_updated_datetime, v.load_datetime
FROM v, lb
WHERE v.start_batch < lb.k
  AND EXISTS (SELECT 1 FROM m WHERE m.gl_string = v.gl_string AND m.batch_no = lb.k AND m.t1chg)
