SELECT max(batch_no) AS k, max(extracted_at) FILTER (WHERE batch_no = (SELECT max(batch_no) FROM account_extracts)) AS t
FROM account_extracts
