WITH r AS (
  SELECT *, replace(trim(budget_text, ' '), ',', '') AS cleaned,
         budget_text IS NULL OR trim(budget_text, ' ') = ''
           OR lower(trim(budget_text, ' ')) = 'n/a' AS empty
  FROM ({{_account_records}}))
SELECT record_id, batch_no, gl_string, company_code, account_name, account_type, rollup_group,
       normal_side, owner_email,
       CASE WHEN NOT empty AND regexp_full_match(cleaned, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(round(CAST(cleaned AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END
         AS budget_amount,
       CASE WHEN gl_string IS NULL THEN 'null_gl_string'
            WHEN NOT regexp_full_match(gl_string, '[0-9]{4}-[0-9]{4}-[0-9]{3}') THEN 'bad_gl_string'
            WHEN NOT empty
             AND NOT regexp_full_match(cleaned, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN 'bad_budget'
       END AS reject_reason
FROM r
