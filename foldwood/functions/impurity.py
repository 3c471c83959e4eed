"""Gini gain calculations for both Spark columns and NumPy arrays.

The gain depends only on each child's row count and sum of squared class counts. Both can be updated
incrementally as rows of one class move between children, so no step needs a dense per-class vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Gains equal to 12 decimal places are tied, so floating-point error can't select or enable a split.
GAIN_RESOLUTION = 1e12

Counts = TypeVar("Counts", Column, np.ndarray)


def sum_of_squares_deltas(
    n: Counts, n_moved: Counts, class_total: Counts
) -> tuple[Counts, Counts]:
    """Return the increase in one child's sum of squares and the decrease in the other's.

    ``n`` rows move between them, from a class of ``class_total`` rows with ``n_moved`` already moved.
    """
    return n * (2 * n_moved + n), n * (2 * (class_total - n_moved) - n)


def gini_gain(
    n_child: Counts, sq_increase: Counts, sq_decrease: Counts, n: Counts, sum_sq: Counts
) -> Counts:
    """Compute a node's impurity minus the size-weighted impurity of its two non-empty children.

    The node has ``n`` rows, and its squared class counts sum to ``sum_sq``. ``sq_increase`` and
    ``sq_decrease`` are the ``sum_of_squares_deltas`` from moving ``n_child`` rows to one child. All
    inputs are integer-valued floats. The gain uses a single division, so a task and a Spark
    aggregate produce bit-identical results from the same sums.
    """
    n_sibling = n - n_child
    numerator = n * (
        sq_increase * n_sibling + (sum_sq - sq_decrease) * n_child
    ) - sum_sq * (n_child * n_sibling)
    return numerator / (n * n * (n_child * n_sibling))


def gain_upper_bound(
    start_stats: Sequence[Column],
    range_stats: Sequence[Column],
    n: Column,
    sum_sq: Column,
) -> Column:
    """Return an upper bound on the gain of any split within a range of sorted rows.

    ``range_stats`` holds the range's row count and its two ``sum_of_squares_deltas``, and
    ``start_stats`` the same for all preceding rows. The bound is null at either end of the node.

    A gain is the squared distance of one child's class counts from a proportional split, divided by
    the product of the child sizes. Across the range, those counts follow a path no longer than
    ``max_path_length``, so by the triangle inequality their distance is at most half of that plus
    the mean distance at the two endpoints.
    """
    end_stats = [start + delta for start, delta in zip(start_stats, range_stats)]
    size_products = [
        n_child * (n - n_child) for n_child, _, _ in (start_stats, end_stats)
    ]
    start_dist, end_dist = (
        F.sqrt(F.abs(gini_gain(*stats, n, sum_sq)) * product)
        for stats, product in zip((start_stats, end_stats), size_products)
    )
    n_range, sq_increase, sq_decrease = range_stats
    max_path_length = F.sqrt(
        n_range
        * F.abs(n_range * (1 + sum_sq / (n * n)) - (sq_increase + sq_decrease) / n)
    )
    return F.when(
        F.least(*size_products) > 0,
        ((start_dist + end_dist + max_path_length) / 2) ** 2 / F.least(*size_products),
    )


def quantise_gain(gain: Column) -> Column:
    """Scale the gain by ``GAIN_RESOLUTION`` and round to an integer; a null gain becomes 0."""
    return F.coalesce(F.floor(gain * GAIN_RESOLUTION + 0.5), F.lit(0))
