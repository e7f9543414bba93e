SELECT batch_no, journal_id, line_no, CASE WHEN is_first THEN 'INSERT' ELSE 'UPDATE' END AS action_type
FROM ({{_journal_appearances}})
WHERE is_first OR chg
