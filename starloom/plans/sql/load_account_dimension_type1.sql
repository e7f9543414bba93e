WITH m AS (
  SELECT *,
         lag(batch_no) OVER w IS NULL AS is_first,
         lag(batch_no) OVER w IS NOT NULL
           AND (account_name IS DISTINCT FROM lag(account_name) OVER w
                OR normal_side IS DISTINCT FROM lag(normal_side) OVER w
                OR owner_email IS DISTINCT FROM lag(owner_email) OVER w
                OR account_type IS DISTINCT FROM lag(account_type) OVER w
                OR rollup_group IS DISTINCT FROM lag(rollup_group) OVER w) AS chg
  FROM ({{_account_batches}})
  WINDOW w AS (PARTITION BY gl_string ORDER BY batch_no)),
lastrow AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gl_string
                                                        ORDER BY batch_no DESC) AS r FROM m)
            WHERE r = 1),
firsts AS (SELECT gl_string, batch_no AS first_batch, load_ts AS first_ts FROM m WHERE is_first),
lastchg AS (SELECT gl_string, load_ts AS chg_ts
            FROM (SELECT *, row_number() OVER (PARTITION BY gl_string ORDER BY batch_no DESC) AS r
                  FROM m WHERE chg) WHERE r = 1)
SELECT row_number() OVER (ORDER BY f.first_batch,
         sha256(replace(replace(l.gl_string, '\', '\\'), '|', '\|'))) AS account_key,
       l.gl_string, l.account_name, l.normal_side, l.owner_email, l.account_type, l.rollup_group,
       f.first_ts AS effective_start_datetime,
       TIMESTAMP '9999-12-31 00:00:00' AS effective_end_datetime, true AS is_current,
       coalesce(c.chg_ts, f.first_ts) AS last_updated_datetime, f.first_ts AS load_datetime
FROM lastrow l JOIN firsts f USING (gl_string) LEFT JOIN lastchg c USING (gl_string)
UNION ALL
SELECT -1, 'unknown', 'unknown', 'unknown', 'unknown', 'unknown', 'unknown',
       TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true,
       TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '1900-01-01 00:00:00'
