WITH f AS (
  SELECT 'dim_gl_account' AS target, batch_no, action_type FROM ({{account_change_feed}})
  UNION ALL
  SELECT 'fact_gl_entry', batch_no, action_type FROM ({{journal_change_feed}})),
b AS (SELECT DISTINCT 'dim_gl_account' AS target, batch_no FROM account_extracts
      UNION ALL SELECT DISTINCT 'fact_gl_entry', batch_no FROM journal_lines)
SELECT b.target, b.batch_no,
       nullif(count(f.action_type) FILTER (WHERE f.action_type = 'INSERT'), 0) AS insert_count,
       nullif(count(f.action_type) FILTER (WHERE f.action_type = 'UPDATE'), 0) AS update_count
FROM b LEFT JOIN f USING (target, batch_no)
GROUP BY b.target, b.batch_no
