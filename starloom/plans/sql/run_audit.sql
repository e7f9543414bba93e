WITH ev AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id, execution_guid, event_type, event_ts,
                                       packagename, package_id, sproc_name, table_name,
                                       machinename, userid, insert_count, update_count
                                       ORDER BY received_at) AS rn
        FROM run_events) WHERE rn = 1),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY execution_guid
                                              ORDER BY event_ts, event_id) AS r FROM ev)
  WHERE r = 1),
counts AS (
  SELECT execution_guid, insert_count, update_count
  FROM (SELECT *, row_number() OVER (PARTITION BY execution_guid
                                     ORDER BY event_ts DESC, event_id DESC) AS r
        FROM ev WHERE event_type = 'counts') WHERE r = 1),
agg AS (
  SELECT execution_guid,
         min(event_ts) FILTER (WHERE event_type = 'start') AS start_ev,
         max(event_ts) FILTER (WHERE event_type = 'end') AS end_time,
         min(event_ts) AS created_datetime, max(event_ts) AS modified_datetime
  FROM ev GROUP BY execution_guid),
errs AS (
  SELECT execution_guid, count(*) AS n FROM load_failures
  WHERE execution_guid IS NOT NULL GROUP BY execution_guid)
SELECT a.execution_guid, f.packagename, f.package_id, f.machinename, f.sproc_name, f.userid,
       coalesce(a.start_ev, a.created_datetime) AS start_time,
       c.insert_count, c.update_count, CAST(NULL AS INTEGER) AS delete_count,
       CAST(coalesce(e.n, 0) AS INTEGER) AS error_count, a.end_time,
       CAST(date_diff('second', date_trunc('second', coalesce(a.start_ev, a.created_datetime)),
                      date_trunc('second', a.end_time)) AS INTEGER) AS duration_seconds,
       CASE WHEN coalesce(e.n, 0) > 0 THEN 'FAILED'
            WHEN a.end_time IS NOT NULL THEN 'SUCCEEDED' ELSE 'INCOMPLETE' END AS status,
       a.created_datetime, a.modified_datetime
FROM agg a JOIN firsts f USING (execution_guid)
LEFT JOIN counts c USING (execution_guid) LEFT JOIN errs e USING (execution_guid)
