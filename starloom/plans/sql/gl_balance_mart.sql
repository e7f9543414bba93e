WITH f AS ({{load_journal_fact}}),
d AS ({{load_account_dimension}})
SELECT date_trunc('month', f.posting_date)::DATE AS posting_month, f.company_code,
       coalesce(d.account_type, 'unknown') AS account_type,
       coalesce(d.rollup_group, 'unknown') AS rollup_group,
       upper(trim(f.currency)) AS currency,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,2)) AS net_amount,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.amount > 0), 0) AS DECIMAL(38,2)) AS debit_amount,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.amount < 0), 0) AS DECIMAL(38,2)) AS credit_amount,
       count(*) AS line_count
FROM f LEFT JOIN d ON d.account_key = f.account_key
GROUP BY ALL
