SELECT journal_id, count(*) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount_lines
FROM ({{_journal_fact_rows}})
GROUP BY journal_id
HAVING coalesce(sum(amount), 0) <> 0 OR count(*) FILTER (WHERE amount IS NULL) > 0
