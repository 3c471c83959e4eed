"""Gini decision trees.

A set of trees is a node table with one row per node: the tree's key columns, followed by

- ``node_path``: empty for the root, then one ``T`` or ``F`` per branch taken from the root;
- ``feature`` and ``threshold``: the split condition ``feature >= threshold``, null for a leaf;
- ``class_counts``: the training row count per class, as ``array<struct<label, n>>``.

Newly trained and stored trees share this schema, so both can be saved, used to route rows and
exported as rules.
"""
