WITH d AS (SELECT *, lead(effective_start_datetime) OVER (PARTITION BY gl_string
                                                           ORDER BY effective_start_datetime) AS nxt
           FROM ({{_account_versions}})),
p AS (
  SELECT gl_string, effective_start_datetime, 'gap' AS problem FROM d
  WHERE nxt IS NOT NULL AND effective_end_datetime < nxt
  UNION ALL SELECT gl_string, effective_start_datetime, 'overlap' FROM d
  WHERE nxt IS NOT NULL AND effective_end_datetime > nxt
  UNION ALL SELECT gl_string, effective_start_datetime, 'empty' FROM d
  WHERE effective_end_datetime <= effective_start_datetime
  UNION ALL SELECT gl_string, effective_start_datetime, 'open_not_current' FROM d
  WHERE effective_end_datetime = TIMESTAMP '9999-12-31 00:00:00' AND NOT is_current
  UNION ALL SELECT gl_string, effective_start_datetime, 'current_not_open' FROM d
  WHERE is_current AND effective_end_datetime <> TIMESTAMP '9999-12-31 00:00:00'
  UNION ALL SELECT gl_string, NULL, 'no_current' FROM d GROUP BY gl_string
  HAVING count(*) FILTER (WHERE is_current) = 0)
SELECT * FROM p
