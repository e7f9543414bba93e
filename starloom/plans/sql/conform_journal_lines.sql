SELECT record_id AS source_record_id, journal_id, line_no, company_code, gl_string,
       CAST(posting_date AS TIMESTAMP) AS posting_datetime, amount, currency, description, status,
       source_system, entered_by, extracted_at AS load_datetime,
       extracted_at AS last_updated_datetime
FROM journal_lines
