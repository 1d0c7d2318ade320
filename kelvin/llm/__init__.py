"""Operators that prepare training text: deduplication, filtering, scoring and packing.

Every operator takes and returns DataFrames.  ``jobs`` holds the named jobs that
apply them to the tables of a data folder.
"""
