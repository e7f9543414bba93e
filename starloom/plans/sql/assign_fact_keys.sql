SELECT journal_id, line_no, first_batch,
       row_number() OVER (ORDER BY first_batch,
         sha256(CAST(journal_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR))) AS fact_key
FROM (SELECT journal_id, line_no, min(batch_no) AS first_batch FROM journal_lines
      GROUP BY journal_id, line_no)
