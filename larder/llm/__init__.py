"""Operators that prepare text documents for language-model training.

Each module holds one operator with a general interface on DataFrames and the
job that runs it over a folder of tables. A document table has the columns
``doc_id`` (unique, never null) and ``text``; other columns pass through or are
ignored as each docstring says.
"""
