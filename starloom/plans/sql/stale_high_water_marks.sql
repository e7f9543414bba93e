WITH ids AS (SELECT record_id, max(modified_at) AS modified_at FROM journal_lines GROUP BY record_id),
newest AS (SELECT max(modified_at) AS newest FROM journal_lines)
SELECT c.etl_config_id, c.package_name, c.table_name, c.source_record_date, c.source_record_id,
       (SELECT count(*) FROM ids
        WHERE c.source_record_date IS NULL OR ids.modified_at > c.source_record_date
           OR (ids.modified_at = c.source_record_date AND ids.record_id > c.source_record_id))
         AS pending_rows,
       newest.newest AS newest_modified_at,
       CAST(floor(epoch_us(newest.newest) / 1000000.0 - epoch_us(c.source_record_date) / 1000000.0)
            AS BIGINT) AS lag_seconds
FROM etl_config c, newest
WHERE c.is_active AND c.table_name IN ('gl_line', 'fact_gl_entry')
