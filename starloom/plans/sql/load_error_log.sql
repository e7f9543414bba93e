SELECT failure_id, 100000 AS error_id, execution_guid,
       CAST(date_diff('second', date_trunc('second', started_at), date_trunc('second', failed_at))
            AS INTEGER) AS seconds_ran,
       db_name, object_name, application_name, packagename, user_name,
       substr('Error: ' || coalesce(CAST(error_number AS VARCHAR), '-1')
              || ' Severity: ' || coalesce(CAST(error_severity AS VARCHAR), '-1')
              || ' State: ' || coalesce(CAST(error_state AS VARCHAR), '-1')
              || ' Line: ' || coalesce(CAST(error_line AS VARCHAR), '-1')
              || ' Procedure: ' || coalesce(error_procedure, object_name, '')
              || ' MSG: ' || coalesce(error_message, ''), 1, 1000) AS error_message,
       server_name, spid, failed_at AS logged_datetime
FROM load_failures
