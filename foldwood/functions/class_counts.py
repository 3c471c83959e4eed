"""Expressions over a tree node's training class counts, stored as ``array<struct<label, n>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_count(counts: Column) -> Column:
    """Sum the row counts across all classes."""
    return F.aggregate(counts["n"], F.expr("0L"), lambda acc, n: acc + n)


def get_class_count(counts: Column, label: Column | str) -> Column:
    """Return a label's count in normalised ``counts``: 0 if absent, null if ``counts`` is null."""
    position = F.array_position(counts["label"], label).cast("int")
    return F.when(position == 0, 0).otherwise(F.get(counts["n"], position - 1))


def normalise_counts(counts: Column) -> Column:
    """Sum counts per label and sort by label, dropping entries without a label or positive count."""
    valid_entries = F.filter(
        counts, lambda entry: entry["label"].isNotNull() & (entry["n"] > 0)
    )

    def sum_for_label(label: Column) -> Column:
        n = total_count(F.filter(valid_entries, lambda entry: entry["label"] == label))
        return F.struct(label.alias("label"), n.alias("n"))

    merged = F.transform(
        F.sort_array(F.array_distinct(valid_entries["label"])), sum_for_label
    )
    # Most counts need only sorting, which is far cheaper than the nested lambdas. Nulls sort first.
    labels = F.sort_array(counts["label"])
    class_sizes = F.sort_array(counts["n"])
    is_valid = F.get(labels, 0).isNotNull() & (F.get(class_sizes, 0) > 0)
    is_distinct = F.size(F.array_distinct(labels)) == F.size(counts)
    normalised = F.when(is_valid & is_distinct, F.sort_array(counts)).otherwise(merged)
    return F.coalesce(normalised, F.array())


def get_majority_class(counts: Column) -> Column:
    """Return the largest entry of normalised ``counts`` (smallest label on ties); null if empty."""
    class_sizes = counts["n"]
    return F.try_element_at(
        counts, F.array_position(class_sizes, F.array_max(class_sizes)).cast("int")
    )


def format_histogram(counts: Column) -> Column:
    """Format normalised ``counts`` as a string such as ``B:3,L:10``; null if empty."""
    parts = F.transform(
        counts, lambda entry: F.format_string("%s:%d", entry["label"], entry["n"])
    )
    return F.when(F.size(counts) > 0, F.array_join(parts, ","))
