WITH ev AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id, execution_guid, event_type, event_ts,
                                       packagename, package_id, sproc_name, table_name,
                                       machinename, userid, insert_count, update_count
                                       ORDER BY received_at) AS rn
        FROM run_events) WHERE rn = 1),
span AS (SELECT min(d) AS lo, max(d) AS hi
         FROM (SELECT CAST(event_ts AS DATE) AS d FROM ev
               UNION ALL SELECT CAST(failed_at AS DATE) FROM load_failures)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
runs AS (
  SELECT CAST(event_ts AS DATE) AS day, sproc_name, machinename
  FROM (SELECT *, row_number() OVER (PARTITION BY execution_guid
                                     ORDER BY event_ts, sproc_name, machinename) AS r FROM ev)
  WHERE r = 1),
cfg AS (SELECT package_name, sproc_name FROM etl_config WHERE is_active),
pk AS (SELECT runs.*, cfg.package_name FROM runs JOIN cfg USING (sproc_name)),
slots AS (SELECT DISTINCT package_name, machinename FROM pk),
missing AS (
  SELECT days.day, 'missing_run' AS kind, slots.machinename, slots.package_name, 0 AS value
  FROM slots, days
  WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.day = days.day AND pk.package_name = slots.package_name
                                       AND pk.machinename = slots.machinename)),
servers AS (SELECT DISTINCT server_name AS machinename FROM load_failures),
per AS (SELECT CAST(failed_at AS DATE) AS day, server_name AS machinename, count(*) AS n
        FROM load_failures GROUP BY ALL),
grid AS (
  SELECT days.day, servers.machinename, coalesce(per.n, 0) AS n
  FROM servers CROSS JOIN days
  LEFT JOIN per ON per.day = days.day AND per.machinename IS NOT DISTINCT FROM servers.machinename),
trail AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY machinename ORDER BY day
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS mean7
  FROM grid)
SELECT * FROM missing
UNION ALL
SELECT day, 'error_spike', machinename, NULL, n FROM trail WHERE n >= 3 AND n > 3 * mean7
