{{stage_journal_lines}}
