SELECT * FROM ({{load_account_dimension}}) WHERE account_key = -1
