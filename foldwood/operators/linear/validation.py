"""Cross-validation and feature ablation for unregularised logistic regression.

Each fold uses only the categories in its training set; test rows with unseen categories are not
scored. All folds and variants are fitted in the same passes over sparse rows, regardless of
cardinality. Input rows must have no missing values, and labels must be 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwood.operators import metrics
from foldwood.operators.batches import arrays_to_matrix
from foldwood.operators.encoding import FeatureEncoder, FeatureEncoderModel
from foldwood.operators.folds import Folds
from foldwood.operators.linear import newton
from foldwood.operators.linear.binary import DesignMatrix
from foldwood.operators.prepare import BASELINE
from foldwood.runtime import cached, checkpoint

_CONFUSION_COLUMN_TYPES = {
    "variant": "string",
    "fold": "int",
    "train_log_loss": "double",
    "label": "int",
    "prediction": "int",
    "n": "bigint",
}


def fold_report(folds: Folds, features: Sequence[str]) -> DataFrame:
    """Return row counts, training loss, test accuracy and test class-0 recall for each fold."""
    return (
        _cross_validate(folds, features, ablated=())
        .groupBy("fold")
        .agg(
            (folds.n_rows - F.sum("n")).alias("n_train"),
            F.sum("n").alias("n_test"),
            metrics.count_where(F.isnull("prediction")).alias("n_unseen"),
            F.max("train_log_loss").alias("train_log_loss"),
            metrics.accuracy_expr().alias("accuracy"),
            metrics.recall_expr(0).alias("recall_0"),
        )
    )


def feature_ablation(
    folds: Folds, features: Sequence[str], ablated: Sequence[str]
) -> DataFrame:
    """Return loss and class-0 recall per ``variant`` (baseline, or one feature set to its mean)."""
    per_variant_df = (
        _cross_validate(folds, features, ablated)
        .groupBy("variant")
        .agg(
            F.collect_set(F.struct("fold", "train_log_loss"))["train_log_loss"].alias(
                "losses"
            ),
            metrics.recall_expr(0).alias("recall_0"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per variant.
    baseline_recall = F.max(
        F.when(F.col("variant") == BASELINE, F.col("recall_0"))
    ).over(Window.partitionBy())
    mean_loss = F.expr(
        "aggregate(sort_array(losses), 0D, (a, b) -> a + b) / size(losses)"
    )
    comparison_df = per_variant_df.select(
        "variant",
        mean_loss.alias("train_log_loss"),
        "recall_0",
        baseline_recall.alias("_base"),
    )
    return metrics.with_recall_change(comparison_df, "recall_0", "_base").drop("_base")


def _cross_validate(
    folds: Folds, features: Sequence[str], ablated: Sequence[str]
) -> DataFrame:
    """Return confusion counts and training loss for every variant and fold."""
    encoder = FeatureEncoder(inputCols=list(features), dropLast=False).fit(folds.rows)
    positions, values = encoder.sparse_row()
    design_df = encoder.indexed(folds.rows).select(
        "chunk",
        F.col("label").cast("int"),
        positions.alias("position"),
        values.alias("value"),
    )
    with cached(design_df):
        models = _FoldModels(design_df, encoder, folds, ablated)
        weights, losses = newton.minimise(
            lambda trial_weights: newton.aggregate_loss_terms(
                design_df, lambda batch: models.sums(batch, trial_weights)
            ),
            model=np.repeat(np.arange(len(models.folds)), models.width),
            n_rows=models.n_train,
            free=models.is_free.ravel(),
        )
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _CONFUSION_COLUMN_TYPES.items()
        )
        return checkpoint(
            design_df.mapInArrow(
                lambda batches: models.test(batches, weights, losses), schema
            )
        )


class _FoldModels:
    """One model per variant and fold, each with a weight for the intercept and for every term.

    Each fold excludes categories absent from its training set. Each variant excludes its ablated
    feature, which is equivalent to replacing the feature with its mean.
    """

    def __init__(
        self,
        design_df: DataFrame,
        encoder: FeatureEncoderModel,
        folds: Folds,
        ablated: Sequence[str],
    ):
        self.variants, self.folds = zip(
            *product([BASELINE, *ablated], range(folds.n_folds))
        )
        self.width = encoder.width + 1
        self.n_train = np.array(
            [folds.n_rows - folds.test_sizes[fold] for fold in self.folds]
        )

        entries_df = design_df.select(
            "chunk", F.inline(F.arrays_zip("position", "value"))
        )
        exclusive_fold = F.expr("IF(min(chunk) = max(chunk), min(chunk), -1)")
        moments_df = entries_df.groupBy("position").agg(
            F.avg("value"),
            F.expr("IF(min(value) < max(value), std(value), 0)"),
            exclusive_fold,
        )
        _, mean, stddev, exclusive_fold = map(
            np.array, moments_df.toArrow().sort_by("position").columns
        )
        is_numeric = np.isin(
            np.arange(encoder.width), list(encoder.number_positions.values())
        )
        # Without regularisation, standardisation only affects conditioning, so folds can share it.
        self._centre = np.append(0.0, mean * is_numeric)
        self._factor = np.append(
            1.0, np.where(is_numeric, newton.safe_reciprocal(stddev), 1.0)
        )

        self._is_seen = np.append(-1, exclusive_fold) != np.array(self.folds)[:, None]
        ablated_positions = [
            encoder.number_positions.get(variant, -2) + 1 for variant in self.variants
        ]
        self.is_free = self._is_seen & (
            np.arange(self.width) != np.array(ablated_positions)[:, None]
        )

    def sums(self, batch: pa.RecordBatch, weights: np.ndarray) -> newton.LossTerms:
        """Compute each model's loss terms over its training rows in the batch."""
        design = DesignMatrix(*self._entries(batch), batch["label"].to_numpy())
        loss_terms = [
            design.sums(
                weights, batch["chunk"].to_numpy() != fold, shift=model_id * self.width
            )
            for model_id, fold in enumerate(self.folds)
        ]
        return newton.LossTerms(*map(np.concatenate, zip(*loss_terms)))

    def test(
        self, batches: Iterator[pa.RecordBatch], weights: np.ndarray, losses: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each model's confusion counts on its test rows, as ``_CONFUSION_COLUMN_TYPES``."""
        for batch in batches:
            (terms, values), fold_ids = self._entries(batch), batch["chunk"].to_numpy()
            for model_id, model_weights in enumerate(weights.reshape(-1, self.width)):
                test_indices = np.flatnonzero(fold_ids == self.folds[model_id])
                is_positive = (
                    model_weights[terms[test_indices]] * values[test_indices]
                ).sum(axis=1) > 0
                is_unseen = ~self._is_seen[model_id, terms[test_indices]].all(axis=1)
                prediction = pa.array(is_positive.astype(np.int32), mask=is_unseen)
                outcomes = pa.table(
                    {
                        "label": batch["label"].take(test_indices),
                        "prediction": prediction,
                    }
                )
                counts = outcomes.group_by(outcomes.column_names).aggregate(
                    [([], "count_all")]
                )
                model_info = (
                    self.variants[model_id],
                    np.int32(self.folds[model_id]),
                    losses[model_id],
                )
                columns = [
                    *(pa.repeat(value, len(counts)) for value in model_info),
                    *counts.columns,
                ]
                yield from pa.table(columns, list(_CONFUSION_COLUMN_TYPES)).to_batches()

    def _entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        n_features = len(batch["position"][0])
        ones = np.ones(len(batch), np.int64)
        terms = np.column_stack(
            [0 * ones, arrays_to_matrix(batch["position"], n_features) + 1]
        )
        values = np.column_stack([ones, arrays_to_matrix(batch["value"], n_features)])
        return terms, (values - self._centre[terms]) * self._factor[terms]
