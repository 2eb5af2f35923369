"""Operators for preparing language-model training data.

Nothing outside this subpackage imports it.  Operators take a DataFrame and
column names and return a table keyed by the row's id, so extra columns of the
input can never clash with theirs.
"""
