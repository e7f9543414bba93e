SELECT batch_no, gl_string, count(*) AS distinct_rows, list_sort(list(record_id)) AS record_ids,
       CAST(NULL AS BIGINT) AS null_keys
FROM (SELECT DISTINCT batch_no, gl_string, record_id FROM account_extracts
      WHERE gl_string IS NOT NULL)
GROUP BY batch_no, gl_string
HAVING count(*) > 1
UNION ALL
SELECT batch_no, NULL, NULL, NULL, count(*) FROM account_extracts WHERE gl_string IS NULL
GROUP BY batch_no
