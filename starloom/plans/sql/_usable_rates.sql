SELECT quote, as_of, rate
FROM (SELECT *, row_number() OVER (PARTITION BY quote, as_of ORDER BY response_id DESC) AS r
      FROM ({{ingest_fx_rates}}) WHERE as_of IS NOT NULL AND rate IS NOT NULL)
WHERE r = 1
