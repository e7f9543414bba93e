WITH m AS ({{_journal_appearances}}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY journal_id, line_no
                                                     ORDER BY batch_no DESC) AS r FROM m)
         WHERE r = 1),
firsts AS (SELECT journal_id, line_no, batch_no AS first_batch, extracted_at AS first_ts
           FROM m WHERE is_first),
lastchg AS (SELECT journal_id, line_no, extracted_at AS chg_ts
            FROM (SELECT *, row_number() OVER (PARTITION BY journal_id, line_no
                                               ORDER BY batch_no DESC) AS r FROM m WHERE chg)
            WHERE r = 1)
SELECT row_number() OVER (ORDER BY f.first_batch,
         sha256(CAST(l.journal_id AS VARCHAR) || '|' || CAST(l.line_no AS VARCHAR))) AS fact_key,
       l.journal_id, l.line_no, l.company_code, l.gl_string, l.posting_date, l.amount, l.currency,
       l.description, l.status, l.source_system, l.entered_by,
       f.first_ts AS load_datetime, coalesce(c.chg_ts, f.first_ts) AS last_updated_datetime
FROM last l JOIN firsts f USING (journal_id, line_no) LEFT JOIN lastchg c USING (journal_id, line_no)
