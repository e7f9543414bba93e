WITH v AS ({{_account_versions}}),
b AS (SELECT DISTINCT batch_no FROM account_extracts),
added AS (SELECT start_batch AS batch_no, count(*) AS n FROM v GROUP BY start_batch),
c AS (SELECT batch_no, insert_count FROM ({{load_action_counts}}) WHERE target = 'dim_gl_account'),
g AS (SELECT b.batch_no, sum(coalesce(added.n, 0)) OVER (ORDER BY b.batch_no) AS rows_after
      FROM b LEFT JOIN added USING (batch_no))
SELECT g.batch_no, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_after - coalesce(lag(rows_after) OVER (ORDER BY g.batch_no), 0) AS BIGINT) AS growth,
       CAST(coalesce(c.insert_count, 0) AS BIGINT) AS inserts,
       rows_after - coalesce(lag(rows_after) OVER (ORDER BY g.batch_no), 0) = coalesce(c.insert_count, 0) AS ok
FROM g LEFT JOIN c USING (batch_no)
