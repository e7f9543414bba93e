WITH f AS (SELECT *, upper(trim(currency, ' ')) AS ccy FROM ({{_journal_fact_rows}})),
r AS ({{_usable_rates}}),
best AS (
  SELECT f.journal_id, f.line_no, r.as_of, r.rate,
         row_number() OVER (PARTITION BY f.journal_id, f.line_no ORDER BY r.as_of DESC) AS k
  FROM f JOIN r ON r.quote = f.ccy AND r.as_of <= f.posting_date
               AND r.as_of >= f.posting_date - INTERVAL 7 DAY)
SELECT f.journal_id, f.line_no, f.posting_date, f.ccy AS currency, f.amount,
       CASE WHEN f.ccy = 'USD' THEN f.posting_date ELSE b.as_of END AS rate_date,
       CASE WHEN f.ccy = 'USD' THEN 1.0 ELSE b.rate END AS usd_rate,
       CAST(f.amount AS DOUBLE) / CASE WHEN f.ccy = 'USD' THEN 1.0 ELSE b.rate END AS amount_usd
FROM f LEFT JOIN best b ON b.journal_id = f.journal_id AND b.line_no = f.line_no AND b.k = 1
