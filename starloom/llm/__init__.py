"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  ``queries`` holds
the jobs that apply the operators to a folder of tables.
"""
