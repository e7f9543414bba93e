WITH a AS (
  SELECT company_code, date_trunc('month', posting_date)::DATE AS posting_month, gl_string,
         CAST(sum(abs(amount)) AS DECIMAL(38,2)) AS activity
  FROM ({{_journal_fact_rows}})
  WHERE gl_string IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL)
SELECT company_code, posting_month,
       CAST(row_number() OVER (PARTITION BY company_code, posting_month
                               ORDER BY activity DESC, gl_string COLLATE "C") AS INTEGER) AS rank,
       gl_string, activity
FROM a
QUALIFY rank <= 5
