{{run_audit}}
