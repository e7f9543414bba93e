WITH j AS (
  SELECT source_file, count(*) AS rows, count(*) - count(DISTINCT record_id) AS repeated_rows
  FROM journal_lines GROUP BY source_file),
jc AS (
  SELECT source_file, count(*) AS conflicting_keys
  FROM (SELECT source_file, journal_id, line_no FROM
          (SELECT DISTINCT source_file, journal_id, line_no, record_id FROM journal_lines)
        GROUP BY ALL HAVING count(*) > 1)
  GROUP BY source_file),
a AS (
  SELECT source_file, count(*) AS rows, count(*) - count(DISTINCT record_id) AS repeated_rows
  FROM account_extracts GROUP BY source_file),
ac AS (
  SELECT source_file, count(*) AS conflicting_keys
  FROM (SELECT source_file, gl_string FROM
          (SELECT DISTINCT source_file, gl_string, record_id FROM account_extracts
           WHERE gl_string IS NOT NULL)
        GROUP BY ALL HAVING count(*) > 1)
  GROUP BY source_file),
u AS (
  SELECT 'journal_lines' AS source_table, j.source_file, rows, repeated_rows,
         coalesce(conflicting_keys, 0) AS conflicting_keys
  FROM j LEFT JOIN jc USING (source_file)
  UNION ALL
  SELECT 'account_extracts', a.source_file, rows, repeated_rows, coalesce(conflicting_keys, 0)
  FROM a LEFT JOIN ac USING (source_file))
SELECT * FROM u WHERE repeated_rows > 0 OR conflicting_keys > 0
