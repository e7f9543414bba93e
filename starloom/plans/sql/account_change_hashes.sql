SELECT record_id, gl_string,
       sha256(concat_ws('|',
         coalesce(replace(replace(account_name, '\', '\\'), '|', '\|'), '\N'),
         coalesce(replace(replace(normal_side, '\', '\\'), '|', '\|'), '\N'),
         coalesce(replace(replace(owner_email, '\', '\\'), '|', '\|'), '\N'))) AS type1_hash,
       sha256(concat_ws('|',
         coalesce(replace(replace(account_type, '\', '\\'), '|', '\|'), '\N'),
         coalesce(replace(replace(rollup_group, '\', '\\'), '|', '\|'), '\N'))) AS type2_hash,
       sha256(concat_ws('|', account_name, normal_side, owner_email)) AS type1_plain,
       sha256(concat_ws('|', account_type, rollup_group)) AS type2_plain
FROM ({{_account_records}})
