WITH cfg AS (SELECT package_name, table_name FROM etl_config
             WHERE is_active AND table_name IN ('gl_account', 'gl_line', 'dim_gl_account',
                                                 'dim_gl_account_flat', 'fact_gl_entry')),
acc AS (SELECT DISTINCT batch_no, gl_string FROM account_extracts WHERE gl_string IS NOT NULL),
acc_c AS (SELECT a.batch_no,
                 count(*) FILTER (WHERE a.batch_no = f.first) AS i,
                 count(*) FILTER (WHERE a.batch_no <> f.first) AS u
          FROM acc a JOIN (SELECT gl_string, min(batch_no) AS first FROM acc GROUP BY 1) f
            USING (gl_string) GROUP BY a.batch_no),
jl AS (SELECT DISTINCT batch_no, journal_id, line_no FROM journal_lines),
jl_c AS (SELECT a.batch_no,
                count(*) FILTER (WHERE a.batch_no = f.first) AS i,
                count(*) FILTER (WHERE a.batch_no <> f.first) AS u
         FROM jl a JOIN (SELECT journal_id, line_no, min(batch_no) AS first FROM jl GROUP BY 1, 2) f
           USING (journal_id, line_no) GROUP BY a.batch_no),
flat AS (
  SELECT *, lag(batch_no) OVER w IS NULL AS is_first,
         lag(batch_no) OVER w IS NOT NULL
           AND (account_name IS DISTINCT FROM lag(account_name) OVER w
                OR normal_side IS DISTINCT FROM lag(normal_side) OVER w
                OR owner_email IS DISTINCT FROM lag(owner_email) OVER w
                OR account_type IS DISTINCT FROM lag(account_type) OVER w
                OR rollup_group IS DISTINCT FROM lag(rollup_group) OVER w) AS chg
  FROM ({{_account_batches}}) WINDOW w AS (PARTITION BY gl_string ORDER BY batch_no)),
flat_c AS (SELECT batch_no, count(*) FILTER (WHERE is_first) AS i,
                  count(*) FILTER (WHERE chg) AS u FROM flat GROUP BY batch_no),
dim_c AS (SELECT batch_no, count(*) FILTER (WHERE action_type = 'INSERT') AS i,
                 count(*) FILTER (WHERE action_type = 'UPDATE') AS u
          FROM ({{account_change_feed}}) GROUP BY batch_no),
fact_c AS (SELECT batch_no, count(*) FILTER (WHERE action_type = 'INSERT') AS i,
                  count(*) FILTER (WHERE action_type = 'UPDATE') AS u
           FROM ({{journal_change_feed}}) GROUP BY batch_no),
ab AS (SELECT DISTINCT batch_no FROM account_extracts),
jb AS (SELECT DISTINCT batch_no FROM journal_lines),
counts AS (
  SELECT 'gl_account' AS table_name, ab.batch_no, c.i, c.u FROM ab LEFT JOIN acc_c c USING (batch_no)
  UNION ALL SELECT 'gl_line', jb.batch_no, c.i, c.u FROM jb LEFT JOIN jl_c c USING (batch_no)
  UNION ALL SELECT 'dim_gl_account', ab.batch_no, c.i, c.u FROM ab LEFT JOIN dim_c c USING (batch_no)
  UNION ALL SELECT 'dim_gl_account_flat', ab.batch_no, c.i, c.u
            FROM ab LEFT JOIN flat_c c USING (batch_no)
  UNION ALL SELECT 'fact_gl_entry', jb.batch_no, c.i, c.u FROM jb LEFT JOIN fact_c c USING (batch_no))
SELECT cfg.package_name, counts.batch_no, nullif(counts.i, 0) AS insert_count,
       nullif(counts.u, 0) AS update_count
FROM cfg JOIN counts USING (table_name)
