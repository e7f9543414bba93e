WITH d AS ({{_account_versions}}),
g AS (SELECT DISTINCT gl_string FROM journal_lines)
SELECT g.gl_string, coalesce(d.account_key, -1) AS account_key,
       d.effective_start_datetime AS version_start
FROM g LEFT JOIN d ON d.gl_string = g.gl_string
 AND d.effective_start_datetime <= TIMESTAMP '2026-01-01 00:00:00'
 AND TIMESTAMP '2026-01-01 00:00:00' < d.effective_end_datetime
