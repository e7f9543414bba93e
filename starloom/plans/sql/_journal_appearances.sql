SELECT *,
       lag(batch_no) OVER w IS NULL AS is_first,
       lag(batch_no) OVER w IS NOT NULL
         AND (company_code IS DISTINCT FROM lag(company_code) OVER w
              OR gl_string IS DISTINCT FROM lag(gl_string) OVER w
              OR posting_date IS DISTINCT FROM lag(posting_date) OVER w
              OR amount IS DISTINCT FROM lag(amount) OVER w
              OR currency IS DISTINCT FROM lag(currency) OVER w
              OR description IS DISTINCT FROM lag(description) OVER w
              OR status IS DISTINCT FROM lag(status) OVER w
              OR source_system IS DISTINCT FROM lag(source_system) OVER w
              OR entered_by IS DISTINCT FROM lag(entered_by) OVER w) AS chg
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, journal_id, line_no
                                                  ORDER BY record_id DESC) AS rn
                     FROM journal_lines) WHERE rn = 1)
WINDOW w AS (PARTITION BY journal_id, line_no ORDER BY batch_no)
