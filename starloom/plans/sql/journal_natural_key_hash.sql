SELECT DISTINCT journal_id, line_no,
       sha256(CAST(journal_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR)) AS nk_hash
FROM journal_lines
