SELECT record_id, batch_no, journal_id, line_no, company_code, gl_string, posting_date,
       modified_at, amount, upper(trim(currency, ' ')) AS currency, description, status,
       source_system, entered_by,
       CASE WHEN gl_string IS NULL THEN 'null_gl_string'
            WHEN NOT regexp_full_match(gl_string, '[0-9]{4}-[0-9]{4}-[0-9]{3}') THEN 'bad_gl_string'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN NOT coalesce(regexp_full_match(upper(trim(currency, ' ')), '[A-Z]{3}'), false)
              THEN 'bad_currency'
       END AS reject_reason
FROM ({{_journal_records}})
