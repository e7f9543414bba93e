WITH l AS (
  SELECT gl_string,
         sha256(concat_ws('|',
           replace(replace(gl_string, '\', '\\'), '|', '\|'),
           replace(replace(coalesce(account_name, 'unknown'), '\', '\\'), '|', '\|'),
           replace(replace(coalesce(normal_side, 'unknown'), '\', '\\'), '|', '\|'),
           replace(replace(coalesce(owner_email, 'unknown'), '\', '\\'), '|', '\|'),
           replace(replace(coalesce(account_type, 'unknown'), '\', '\\'), '|', '\|'),
           replace(replace(coalesce(rollup_group, 'unknown'), '\', '\\'), '|', '\|'))) AS h
  FROM ({{stage_account_extracts}})),
r AS (
  SELECT gl_string,
         sha256(concat_ws('|',
           replace(replace(gl_string, '\', '\\'), '|', '\|'),
           replace(replace(account_name, '\', '\\'), '|', '\|'),
           replace(replace(normal_side, '\', '\\'), '|', '\|'),
           replace(replace(owner_email, '\', '\\'), '|', '\|'),
           replace(replace(account_type, '\', '\\'), '|', '\|'),
           replace(replace(rollup_group, '\', '\\'), '|', '\|'))) AS h
  FROM ({{_account_versions}}) WHERE is_current),
j AS (SELECT l.h AS lh, r.h AS rh FROM l FULL OUTER JOIN r ON l.gl_string = r.gl_string),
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
