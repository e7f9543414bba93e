WITH m AS ({{_account_appearances}}),
last_t1 AS (
  SELECT gl_string, batch_no AS t1_batch, load_ts AS t1_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY gl_string ORDER BY batch_no DESC) AS r
        FROM m WHERE t1chg)
  WHERE r = 1),
v AS (
  SELECT *, CASE WHEN is_first THEN 0 ELSE 1 END AS kind,
         lead(batch_no) OVER (PARTITION BY gl_string ORDER BY batch_no) AS next_batch,
         lead(load_ts) OVER (PARTITION BY gl_string ORDER BY batch_no) AS next_ts
  FROM m WHERE is_first OR t2chg)
SELECT row_number() OVER (ORDER BY v.batch_no, kind,
         sha256(replace(replace(v.gl_string, '\', '\\'), '|', '\|'))) AS account_key,
       v.gl_string, last_name AS account_name, last_side AS normal_side, last_email AS owner_email,
       account_type, rollup_group,
       v.load_ts AS effective_start_datetime,
       coalesce(next_ts, TIMESTAMP '9999-12-31 00:00:00') AS effective_end_datetime,
       next_batch IS NULL AS is_current,
       CASE greatest(v.batch_no, coalesce(next_batch, -1),
                     CASE WHEN t1_batch > v.batch_no THEN t1_batch ELSE -1 END)
            WHEN v.batch_no THEN v.load_ts
            WHEN next_batch THEN next_ts
            ELSE t1_ts END AS last_updated_datetime,
       v.load_ts AS load_datetime,
       v.batch_no AS start_batch, kind, next_batch
FROM v LEFT JOIN last_t1 USING (gl_string)
