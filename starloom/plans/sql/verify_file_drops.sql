SELECT drop_id, partner, file_name, arrived_at, byte_count, sha256_hex,
       (declared_sha256 IS NOT NULL AND lower(declared_sha256) <> lower(sha256_hex))
         OR (declared_bytes IS NOT NULL AND declared_bytes <> byte_count) AS tampered,
       EXISTS (SELECT 1 FROM file_drops e
               WHERE lower(e.sha256_hex) = lower(d.sha256_hex)
                 AND (e.arrived_at < d.arrived_at
                      OR (e.arrived_at = d.arrived_at AND e.drop_id < d.drop_id))) AS replayed,
       declared_sha256 IS NULL AS unverified
FROM file_drops d
