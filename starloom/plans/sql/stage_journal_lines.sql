SELECT record_id, batch_no, journal_id, line_no, company_code, gl_string, posting_date, modified_at,
       amount, currency, description, status, source_system, entered_by
FROM (SELECT *, row_number() OVER (PARTITION BY journal_id, line_no
                                   ORDER BY batch_no DESC, record_id DESC) AS rn
      FROM journal_lines)
WHERE rn = 1
