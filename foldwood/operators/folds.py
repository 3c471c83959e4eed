"""Contiguous folds for cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.errors import TooFewRowsError
from foldwood.operators.ordering import RowOrder


@dataclass(frozen=True)
class Folds:
    """Folds defined by the ``chunk`` column. Fold i tests on chunk i and trains on the rest."""

    rows: DataFrame
    n_rows: int
    test_sizes: tuple[int, ...]

    @property
    def n_folds(self) -> int:
        """The number of chunks used as test sets."""
        return len(self.test_sizes)

    def training_rows(self, fold: int) -> DataFrame:
        """Return the training set for ``fold``."""
        return self.rows.filter(~self._is_tested_in(fold))

    def test_rows(self, fold: int) -> DataFrame:
        """Return the test set for ``fold``."""
        return self.rows.filter(self._is_tested_in(fold))

    def _is_tested_in(self, fold: int) -> Column:
        if not 0 <= fold < self.n_folds:
            raise ValueError(
                f"fold {fold} is not among the folds 0 to {self.n_folds - 1}"
            )
        return F.col("chunk") == fold


def contiguous_folds(
    rows: DataFrame, keys: Sequence[str], n_folds: int, train_only_chunks: int = 0
) -> Folds:
    """Split ``rows``, ordered by unique ``keys``, into chunks whose sizes differ by at most 1.

    Larger chunks come first, and the last ``train_only_chunks`` are never used as test sets. Only
    the chunk boundary keys are computed, so the rows themselves are not shuffled.
    """
    n_chunks = n_folds + train_only_chunks
    order = RowOrder(rows, keys)
    size, remainder = _get_chunk_sizes(order.n_rows, n_chunks)
    boundaries = [chunk * size + min(chunk, remainder) for chunk in range(1, n_chunks)]
    test_sizes = tuple(size + (fold < remainder) for fold in range(n_folds))
    return Folds(
        order.cut_at(boundaries).assign(rows, "chunk"), order.n_rows, test_sizes
    )


def numbered_chunks(rows: DataFrame, keys: Sequence[str], n_chunks: int) -> DataFrame:
    """Add ``row_position`` and ``chunk``, using the same chunking as ``contiguous_folds``."""
    order = RowOrder(rows, keys)
    size, remainder = _get_chunk_sizes(order.n_rows, n_chunks)
    chunk_sql = f"greatest(row_position DIV {size + 1}, (row_position - {remainder}) DIV {size})"
    return order.numbered().withColumn("chunk", F.expr(chunk_sql).cast("int"))


def explode_folds(n_folds: int) -> Column:
    """Return a ``fold`` column that explodes each row into one row per fold."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")


def fold_class_balance(folds: Folds, key: str) -> DataFrame:
    """Return train and test counts per fold and label, including zeros, with test key ranges."""
    per_chunk = folds.rows.groupBy("label", "chunk").agg(
        F.struct(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")
        ).alias("tested")
    )
    per_label = per_chunk.groupBy("label").agg(
        F.sum("tested.n").alias("n_label"),
        F.map_from_entries(F.collect_list(F.struct("chunk", "tested"))).alias(
            "by_chunk"
        ),
    )
    per_fold = per_label.select("*", explode_folds(folds.n_folds)).withColumn(
        "tested", F.try_element_at("by_chunk", "fold")
    )
    n_test = F.coalesce("tested.n", F.lit(0))
    fold_window = Window.partitionBy("fold")
    return per_fold.select(
        "fold",
        "label",
        (F.col("n_label") - n_test).alias("n_train"),
        n_test.alias("n_test"),
        F.min("tested.low").over(fold_window).alias("first_test_id"),
        F.max("tested.high").over(fold_window).alias("last_test_id"),
    )


def _get_chunk_sizes(n_rows: int, n_chunks: int) -> tuple[int, int]:
    """Return the base chunk size and the number of chunks with one extra row."""
    if n_chunks < 2:
        raise ValueError(f"cross-validation needs at least 2 chunks, not {n_chunks}")
    if n_rows < n_chunks:
        raise TooFewRowsError(f"cannot cut {n_rows} usable rows into {n_chunks} chunks")
    return divmod(n_rows, n_chunks)
