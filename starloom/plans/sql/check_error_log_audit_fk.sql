SELECT failure_id, execution_guid, failed_at, packagename FROM load_failures f
WHERE execution_guid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM run_events e WHERE e.execution_guid = f.execution_guid)
