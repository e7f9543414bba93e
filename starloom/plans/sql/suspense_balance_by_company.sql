WITH m AS (
  SELECT company_code, date_trunc('month', posting_date)::DATE AS posting_month,
         count(*) AS line_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount
  FROM ({{_journal_fact_rows}}) WHERE gl_string = '0000-1999-000'
  GROUP BY ALL)
SELECT *, CAST(sum(net_amount) OVER (PARTITION BY company_code ORDER BY posting_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(38,2)) AS closing_balance
FROM m
