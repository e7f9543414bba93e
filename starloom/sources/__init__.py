"""Reading source tables, landing raw files and incremental extraction."""
