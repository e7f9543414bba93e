SELECT batch_no, journal_id, line_no, count(*) AS distinct_rows,
       list_sort(list(record_id)) AS record_ids
FROM (SELECT DISTINCT batch_no, journal_id, line_no, record_id FROM journal_lines)
GROUP BY batch_no, journal_id, line_no
HAVING count(*) > 1
