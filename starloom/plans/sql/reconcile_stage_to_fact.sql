WITH l AS (
  SELECT journal_id, line_no,
         sha256(concat_ws('|',
           CAST(journal_id AS VARCHAR), CAST(line_no AS VARCHAR),
           coalesce(replace(replace(company_code, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(gl_string, '\', '\\'), '|', '\|'), '\N'),
           coalesce(strftime(posting_date, '%Y-%m-%d'), '\N'),
           coalesce(CAST(amount AS VARCHAR), '\N'),
           coalesce(replace(replace(currency, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(description, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(status, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(source_system, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(entered_by, '\', '\\'), '|', '\|'), '\N'))) AS h
  FROM ({{stage_journal_lines}})),
r AS (
  SELECT journal_id, line_no,
         sha256(concat_ws('|',
           CAST(journal_id AS VARCHAR), CAST(line_no AS VARCHAR),
           coalesce(replace(replace(company_code, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(gl_string, '\', '\\'), '|', '\|'), '\N'),
           coalesce(strftime(posting_date, '%Y-%m-%d'), '\N'),
           coalesce(CAST(amount AS VARCHAR), '\N'),
           coalesce(replace(replace(currency, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(description, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(status, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(source_system, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(entered_by, '\', '\\'), '|', '\|'), '\N'))) AS h
  FROM ({{_journal_fact_rows}})),
j AS (SELECT l.h AS lh, r.h AS rh FROM l FULL OUTER JOIN r
        ON l.journal_id = r.journal_id AND l.line_no = r.line_no),
s AS (
  SELECT count(lh) AS left_rows, count(rh) AS right_rows,
         CAST(coalesce(sum(CAST(('0x' || substr(lh, 1, 15)) AS UBIGINT)::HUGEINT), 0) AS DECIMAL(38,0)) AS left_hash,
         CAST(coalesce(sum(CAST(('0x' || substr(rh, 1, 15)) AS UBIGINT)::HUGEINT), 0) AS DECIMAL(38,0)) AS right_hash,
         count(*) FILTER (WHERE lh IS NOT NULL AND rh IS NULL) AS keys_only_left,
         count(*) FILTER (WHERE rh IS NOT NULL AND lh IS NULL) AS keys_only_right,
         count(*) FILTER (WHERE lh IS NOT NULL AND rh IS NOT NULL AND lh <> rh) AS keys_differing
  FROM j)
SELECT *, keys_only_left = 0 AND keys_only_right = 0 AND keys_differing = 0
          AND left_hash = right_hash AND left_rows = right_rows AS matched
FROM s
