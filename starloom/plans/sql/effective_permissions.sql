WITH p AS ({{_principals}}),
em AS ({{effective_role_membership}}),
routes AS (
  SELECT db_name, principal_id, principal_id AS grantee, 0 AS via FROM p
  UNION ALL
  SELECT db_name, member_principal_id, role_principal_id, depth FROM em),
grants AS (
  SELECT DISTINCT dp.db_name, dp.grantee_principal_id AS grantee, dp.state, dp.permission_name,
         dp.class_desc, dp.major_id, dp.minor_id
  FROM db_permissions dp
  WHERE EXISTS (SELECT 1 FROM p WHERE p.db_name = dp.db_name
                                  AND p.principal_id = dp.grantee_principal_id))
SELECT r.db_name, r.principal_id, p.name AS principal_name, p.type AS principal_type, g.state,
       g.permission_name, g.class_desc, g.major_id, g.minor_id, CAST(min(r.via) AS INTEGER) AS via
FROM routes r
JOIN grants g ON g.db_name = r.db_name AND g.grantee = r.grantee
JOIN p ON p.db_name = r.db_name AND p.principal_id = r.principal_id
GROUP BY ALL
