WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY journal_id, line_no
                                              ORDER BY batch_no, record_id DESC) AS r
                 FROM journal_lines) WHERE r = 1),
x AS (SELECT *, posting_date < (date_trunc('month', extracted_at) - INTERVAL 1 MONTH)::DATE AS late,
             date_diff('day', posting_date, CAST(extracted_at AS DATE)) AS days_late
      FROM firsts)
SELECT company_code, batch_no, count(*) AS first_arrivals,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_abs_amount,
       CAST(max(days_late) FILTER (WHERE late) AS INTEGER) AS max_days_late
FROM x GROUP BY company_code, batch_no
