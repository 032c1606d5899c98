"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and,
at its end, the query that applies it to the standard corpus tables.
"""
