SELECT record_id, batch_no, gl_string, company_code, account_name, account_type, rollup_group,
       normal_side, owner_email, budget_text
FROM (SELECT *, row_number() OVER (PARTITION BY gl_string ORDER BY batch_no DESC, record_id DESC) AS rn
      FROM account_extracts WHERE gl_string IS NOT NULL)
WHERE rn = 1
