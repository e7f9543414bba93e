WITH d AS ({{_account_versions}}),
f AS (SELECT gl_string, max(posting_date) AS last_posting_date FROM ({{_journal_fact_rows}})
      WHERE posting_date <= DATE '2026-12-31' GROUP BY gl_string)
SELECT d.gl_string, d.account_key, d.account_name, f.last_posting_date,
       CAST(date_diff('day', f.last_posting_date, DATE '2026-12-31') AS INTEGER) AS days_idle
FROM d LEFT JOIN f ON f.gl_string = d.gl_string
WHERE d.is_current
  AND NOT coalesce(f.last_posting_date > DATE '2026-12-31' - INTERVAL 180 DAY, false)
