"""General-ledger warehouse jobs built from the generic operators.

Every public job takes ``(spark, base_dir)``, reads the source tables from
``base_dir`` and returns a DataFrame; optional keyword parameters have
documented defaults.
"""
