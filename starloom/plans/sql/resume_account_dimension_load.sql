{{load_account_dimension}}
