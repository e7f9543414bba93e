SELECT server_name, time_bucket(INTERVAL 1 HOUR, failed_at) AS window_start, count(*) AS failures,
       count(*) >= 5 AS alert
FROM load_failures GROUP BY ALL
