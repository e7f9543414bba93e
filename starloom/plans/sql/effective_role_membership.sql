WITH RECURSIVE p AS ({{_principals}}),
links AS (
  SELECT DISTINCT rm.db_name, rm.member_principal_id, rm.role_principal_id
  FROM role_members rm
  JOIN p r ON r.db_name = rm.db_name AND r.principal_id = rm.role_principal_id
  JOIN p m ON m.db_name = rm.db_name AND m.principal_id = rm.member_principal_id),
closure(db_name, member_principal_id, role_principal_id, depth) AS (
  SELECT db_name, member_principal_id, role_principal_id, 1 FROM links
  WHERE member_principal_id <> role_principal_id
  UNION
  SELECT c.db_name, c.member_principal_id, l.role_principal_id, c.depth + 1
  FROM closure c JOIN links l
    ON l.db_name = c.db_name AND l.member_principal_id = c.role_principal_id
  WHERE c.depth < 64 AND l.role_principal_id <> c.member_principal_id),
best AS (SELECT db_name, member_principal_id, role_principal_id, min(depth) AS depth
         FROM closure GROUP BY ALL)
SELECT b.db_name, b.member_principal_id, b.role_principal_id, m.name AS member_name,
       m.type AS member_type, r.name AS role_name, CAST(b.depth AS INTEGER) AS depth
FROM best b
JOIN p m ON m.db_name = b.db_name AND m.principal_id = b.member_principal_id
JOIN p r ON r.db_name = b.db_name AND r.principal_id = b.role_principal_id
