{{load_journal_fact}}
