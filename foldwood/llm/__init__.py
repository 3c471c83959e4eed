"""Operators that turn a raw text corpus into training data for language models.

They tokenize, score, deduplicate, redact and pack. Each takes DataFrames and column names.
Operators that add columns overwrite any input column of the same name and pass all other columns
through unchanged. Nothing else in the library depends on this package.
"""
