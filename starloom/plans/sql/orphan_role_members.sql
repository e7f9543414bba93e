WITH p AS (SELECT DISTINCT db_name, principal_id FROM db_principals)
SELECT rm.db_name, rm.role_principal_id, rm.member_principal_id,
       CASE WHEN r.principal_id IS NULL AND m.principal_id IS NULL THEN 'both'
            WHEN r.principal_id IS NULL THEN 'role' ELSE 'member' END AS missing
FROM role_members rm
LEFT JOIN p r ON r.db_name = rm.db_name AND r.principal_id = rm.role_principal_id
LEFT JOIN p m ON m.db_name = rm.db_name AND m.principal_id = rm.member_principal_id
WHERE r.principal_id IS NULL OR m.principal_id IS NULL
