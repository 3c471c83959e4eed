"""Reusable DataFrame transformations.

The class label is always in the ``label`` column, which ``prepare.select_labelled`` creates.
Operators that take grouping columns (``by``) process each group independently in a single job.
Column names that start with an underscore are reserved for temporary columns.
"""
