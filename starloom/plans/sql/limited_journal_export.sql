SELECT CAST(row_number() OVER (ORDER BY posting_date, journal_id, line_no) AS INTEGER) AS export_rank,
       journal_id, line_no, posting_date, gl_string, amount, currency, description, status,
       'auditor' AS requester
FROM ({{_journal_fact_rows}})
WHERE company_code = '1000' AND posting_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
QUALIFY export_rank <= 10000
