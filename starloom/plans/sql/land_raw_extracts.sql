SELECT 'account_extracts' AS source_table, source_file, min(batch_no) AS batch_no,
       count(*) AS rows_landed, count(DISTINCT record_id) AS distinct_records,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM account_extracts GROUP BY source_file
UNION ALL
SELECT 'journal_lines', source_file, min(batch_no), count(*), count(DISTINCT record_id),
       min(record_id), max(record_id)
FROM journal_lines GROUP BY source_file
