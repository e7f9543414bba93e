WITH fact AS ({{_journal_fact_rows}}),
dim AS ({{load_account_dimension}})
SELECT fact.fact_key, fact.journal_id, fact.line_no, coalesce(dim.account_key, -1) AS account_key,
       fact.company_code, fact.gl_string, fact.posting_date, fact.amount, fact.currency,
       fact.description, fact.status, fact.source_system, fact.entered_by, fact.load_datetime,
       fact.last_updated_datetime
FROM fact LEFT JOIN dim
  ON dim.account_key <> -1 AND dim.gl_string = fact.gl_string
 AND dim.effective_start_datetime <= CAST(fact.posting_date AS TIMESTAMP)
 AND CAST(fact.posting_date AS TIMESTAMP) < dim.effective_end_datetime
