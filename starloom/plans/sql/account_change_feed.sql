WITH v AS ({{_account_versions}}),
m AS ({{_account_appearances}})
SELECT start_batch AS batch_no, gl_string, account_key, 'INSERT' AS action_type,
       CASE WHEN kind = 0 THEN 'new_member' ELSE 'type2_insert' END AS step
FROM v
UNION ALL
SELECT next_batch, gl_string, account_key, 'UPDATE', 'type2_expire' FROM v WHERE next_batch IS NOT NULL
UNION ALL
SELECT m.batch_no, m.gl_string, v.account_key, 'UPDATE', 'type1'
FROM m JOIN v ON v.gl_string = m.gl_string AND v.start_batch < m.batch_no
WHERE m.t1chg
