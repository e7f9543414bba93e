WITH mark AS (
  SELECT source_record_date AS d, source_record_id AS i FROM etl_config
  WHERE table_name = 'gl_line' AND is_active
  ORDER BY etl_config_id DESC LIMIT 1)
SELECT * EXCLUDE (rn)
FROM (SELECT j.*, row_number() OVER (PARTITION BY j.record_id) AS rn
      FROM journal_lines j LEFT JOIN mark ON true
      WHERE mark.d IS NULL
         OR j.modified_at > mark.d
         OR (j.modified_at = mark.d AND j.record_id > mark.i))
WHERE rn = 1
