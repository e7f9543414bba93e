WITH latest AS (
  SELECT file_name, drop_id, declared_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name
                                     ORDER BY arrived_at DESC, drop_id DESC) AS r FROM file_drops)
  WHERE r = 1),
landed AS (
  SELECT source_file AS file_name, count(*) AS landed_rows
  FROM (SELECT source_file FROM account_extracts UNION ALL SELECT source_file FROM journal_lines)
  GROUP BY source_file)
SELECT coalesce(l.file_name, n.file_name) AS file_name, l.drop_id, l.declared_rows,
       coalesce(n.landed_rows, 0) AS landed_rows,
       CASE WHEN l.file_name IS NULL THEN 'unmanifested'
            WHEN l.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(n.landed_rows, 0) = l.declared_rows THEN 'match'
            WHEN coalesce(n.landed_rows, 0) < l.declared_rows THEN 'short'
            ELSE 'over' END AS status
FROM latest l FULL OUTER JOIN landed n ON l.file_name = n.file_name
