WITH a AS ({{run_audit}}),
g AS (SELECT *, date_trunc('month', start_time)::DATE AS month FROM a),
ranked AS (
  SELECT sproc_name, month, duration_seconds,
         row_number() OVER (PARTITION BY sproc_name, month ORDER BY duration_seconds) AS pos,
         count(*) OVER (PARTITION BY sproc_name, month) AS n
  FROM g WHERE duration_seconds IS NOT NULL),
pct AS (
  SELECT sproc_name, month,
         max(duration_seconds) FILTER (WHERE pos = ceil(0.5 * n)) AS median_seconds,
         max(duration_seconds) FILTER (WHERE pos = ceil(0.95 * n)) AS p95_seconds
  FROM ranked GROUP BY ALL)
SELECT g.sproc_name, g.month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'INCOMPLETE') AS incomplete,
       CAST(any_value(pct.median_seconds) AS INTEGER) AS median_seconds,
       CAST(any_value(pct.p95_seconds) AS INTEGER) AS p95_seconds
FROM g LEFT JOIN pct ON pct.sproc_name IS NOT DISTINCT FROM g.sproc_name AND pct.month = g.month
GROUP BY g.sproc_name, g.month
