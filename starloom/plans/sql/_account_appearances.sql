SELECT *,
       lag(batch_no) OVER w IS NULL AS is_first,
       lag(batch_no) OVER w IS NOT NULL
         AND (account_name IS DISTINCT FROM lag(account_name) OVER w
              OR normal_side IS DISTINCT FROM lag(normal_side) OVER w
              OR owner_email IS DISTINCT FROM lag(owner_email) OVER w) AS t1chg,
       lag(batch_no) OVER w IS NOT NULL
         AND (account_type IS DISTINCT FROM lag(account_type) OVER w
              OR rollup_group IS DISTINCT FROM lag(rollup_group) OVER w) AS t2chg,
       last_value(account_name) OVER wall AS last_name,
       last_value(normal_side) OVER wall AS last_side,
       last_value(owner_email) OVER wall AS last_email
FROM ({{_account_batches}})
WINDOW w AS (PARTITION BY gl_string ORDER BY batch_no),
       wall AS (PARTITION BY gl_string ORDER BY batch_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
