"""Fit an L2-regularised logistic regression per group, for many groups with skewed sizes.

Each model uses only the terms present in its group, so categories from other groups add no cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.operators.batches import (
    factorise_keys,
    lookup_row_indices,
    arrays_to_matrix,
)
from foldwood.operators.encoding import FeatureEncoder
from foldwood.operators.joins import lookup_join
from foldwood.operators.linear import newton
from foldwood.operators.linear.binary import DesignMatrix
from foldwood.operators.pipelines import INTERCEPT, INTERCEPT_POSITION
from foldwood.runtime import cached, checkpoint

# Groups with up to this many rows are fitted in a single task; larger ones use a distributed fit.
TASK_ROWS = 250_000
BUNDLE_ROWS = 4_096
LARGE_GROUPS_PER_WAVE = 256

_FIT_COLUMNS = """position int, next_position int, coefficient double, n_rows bigint,
    objective double"""
# Per-term summary statistics, mapping Arrow aggregation names to Spark SQL functions.
_MOMENTS = {
    "count": "count",
    "mean": "avg",
    "variance": "var_pop",
    "min": "min",
    "max": "max",
}


def fit_per_group(
    df: DataFrame, features: Sequence[str], by: Sequence[str], penalty: float = 0.3
) -> DataFrame:
    """Return ``coefficient``, ``n_rows`` and ``objective`` per group and ``term``.

    Groups with only one label are skipped. Input rows must have no missing values.

    The objective is the mean log loss plus ``penalty / 2 * sum((w * s) ** 2)``, where ``s`` is a
    term's sample standard deviation in the group. All groups share one categorical encoding,
    and a term that is constant within a group gets a coefficient of 0 for that group.
    """
    encoder = FeatureEncoder(inputCols=list(features)).fit(df)
    positions, values = encoder.sparse_row()
    design_df = encoder.indexed(df).select(
        *by,
        "label",
        F.array_prepend(positions, INTERCEPT_POSITION).alias("position"),
        F.array_prepend(values, 1.0).alias("value"),
    )
    sizes_df = df.groupBy(*by).agg(
        F.count("*").alias("_size"), F.expr("min(label) < max(label)").alias("_mixed")
    )
    sizes_df = checkpoint(sizes_df.filter("_mixed").drop("_mixed"))
    is_large = F.col("_size") > TASK_ROWS
    n_rows, n_large = sizes_df.agg(F.sum("_size"), F.count_if(is_large)).first()

    small_groups_df = lookup_join(design_df, sizes_df.filter(~is_large), by)
    fit_dfs = [
        _fit_in_tasks(small_groups_df, by, (n_rows or 0) // BUNDLE_ROWS + 1, penalty)
    ]
    n_batches = -(-n_large // LARGE_GROUPS_PER_WAVE)
    for batch_id in range(n_batches):
        groups_df = sizes_df.filter(
            is_large & (F.pmod(F.xxhash64(*by), F.lit(n_batches)) == batch_id)
        )
        if not groups_df.isEmpty():
            fit_dfs.append(
                _fit_distributed(lookup_join(design_df, groups_df, by), by, penalty)
            )

    # Densify the output: expand each fitted term to cover the missing positions before the next.
    last_position = F.coalesce("next_position", F.lit(encoder.width)) - 1
    all_positions = F.posexplode(F.sequence("position", last_position)).alias(
        "_distance", "position"
    )
    fitted_df = reduce(DataFrame.unionByName, fit_dfs)
    dense_df = fitted_df.select(
        *by, all_positions, "coefficient", "n_rows", "objective"
    )
    return lookup_join(
        dense_df, encoder.term_table(df.sparkSession), ["position"], "left"
    ).select(
        *by,
        F.coalesce("term", F.lit(INTERCEPT)).alias("term"),
        F.expr("IF(_distance = 0, coefficient, 0D) AS coefficient"),
        "n_rows",
        "objective",
    )


def _fit_in_tasks(
    design_df: DataFrame, by: Sequence[str], n_buckets: int, penalty: float
) -> DataFrame:
    """Hash groups into buckets with one shuffle, then fit each bucket's groups in a single task."""

    def fit_bucket(table: pa.Table) -> pa.Table:
        positions, values = (
            table[name].combine_chunks() for name in ("position", "value")
        )
        entries = table.select(by).take(positions.value_parent_indices())
        entries = entries.append_column("position", positions.flatten())
        entries = entries.append_column("value", values.flatten())
        by_term = entries.filter(entries["position"].is_valid()).group_by(
            [*by, "position"], False
        )
        layout = _GroupWeightLayout(
            by_term.aggregate([("value", name) for name in _MOMENTS]), by
        )
        return layout.fit(layout.design(table).sums, penalty)

    by_bucket = design_df.groupBy(F.pmod(F.xxhash64(*by), F.lit(n_buckets)))
    return by_bucket.applyInArrow(fit_bucket, _build_fit_schema(design_df, by))


def _fit_distributed(
    design_df: DataFrame, by: Sequence[str], penalty: float
) -> DataFrame:
    """Fit large groups by aggregating loss terms on each pass, without shuffling the rows."""
    with cached(design_df):
        entries_df = design_df.select(*by, F.inline(F.arrays_zip("position", "value")))
        by_term = entries_df.filter(F.isnotnull("position")).groupBy(*by, "position")
        moment_exprs = (
            F.expr(f"{func}(value) AS value_{name}") for name, func in _MOMENTS.items()
        )
        layout = _GroupWeightLayout(by_term.agg(*moment_exprs).toArrow(), by)

        def compute_loss_terms(weights: np.ndarray) -> newton.LossTerms:
            return newton.aggregate_loss_terms(
                design_df, lambda batch: layout.design(pa.table(batch)).sums(weights)
            )

        fit_table = layout.fit(compute_loss_terms, penalty)
    return checkpoint(
        design_df.sparkSession.createDataFrame(
            fit_table, _build_fit_schema(design_df, by)
        )
    )


def _build_fit_schema(design_df: DataFrame, by: Sequence[str]) -> str:
    return f"{design_df.select(*by).schema.toNullable().toDDL()}, {_FIT_COLUMNS}"


class _GroupWeightLayout:
    """Weight vector layout with one entry per observed (group, term), built from term moments."""

    def __init__(self, moments: pa.Table, by: Sequence[str]):
        moments = moments.sort_by([(name, "ascending") for name in (*by, "position")])
        self._by = list(by)
        self._terms = moments.select([*by, "position"])
        self._model = factorise_keys(moments.select(by))
        self._position = moments["position"].to_numpy()
        self._intercepts = np.flatnonzero(self._position == INTERCEPT_POSITION)
        count, mean, variance, minimum, maximum = (
            moments[f"value_{m}"].to_numpy() for m in _MOMENTS
        )
        self._n_rows = count[self._intercepts]
        n = self._n_rows[self._model]
        density = count / n
        self._varies = (minimum < maximum) | (count < n)
        stddev = np.sqrt(density * (variance + (1 - density) * mean**2) * n / (n - 1))
        # Centre only the terms present in every row, to preserve sparsity.
        self._centre = mean * (count == n) * self._varies
        self._factor = newton.safe_reciprocal(stddev * self._varies)
        self._factor[self._intercepts] = 1.0

    def design(self, table: pa.Table) -> DesignMatrix:
        """Build a standardised design matrix for rows of these groups, indexed like the weights."""
        width = len(table["position"][0])
        group_keys = self._terms.select(self._by).take(self._intercepts)
        model_ids = lookup_row_indices(group_keys, table.select(self._by))[:, None]
        positions = arrays_to_matrix(table["position"], width).astype(np.float64)
        # Forward-fill positions for categories with no term; their values are zeroed below.
        filled_positions = np.fmax.accumulate(positions, axis=1).astype(np.int64)
        terms = np.searchsorted(
            (self._model << 32) + self._position, (model_ids << 32) + filled_positions
        )
        values = (
            arrays_to_matrix(table["value"], width) - self._centre[terms]
        ) * self._factor[terms]
        return DesignMatrix(
            terms, values * ~np.isnan(positions), table["label"].to_numpy()
        )

    def fit(
        self,
        compute_loss_terms: Callable[[np.ndarray], newton.LossTerms],
        penalty: float,
    ) -> pa.Table:
        """Fit all groups; return ``_FIT_COLUMNS`` per term, with original-scale coefficients."""
        model_ids = self._model
        is_free = self._factor > 0
        ridge = penalty * self._varies
        weights, objectives = newton.minimise(
            compute_loss_terms, model_ids, self._n_rows, is_free, ridge
        )
        coefficients = weights * self._factor
        coefficients[self._intercepts] -= np.bincount(
            model_ids, coefficients * self._centre
        )
        next_positions = np.roll(self._position, -1)
        return pa.table(
            {
                **dict(zip(self._terms.column_names, self._terms.columns)),
                "next_position": pa.array(
                    next_positions, mask=next_positions == INTERCEPT_POSITION
                ),
                "coefficient": coefficients,
                "n_rows": self._n_rows[model_ids],
                "objective": objectives[model_ids],
            }
        )
