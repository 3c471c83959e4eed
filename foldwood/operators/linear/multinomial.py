"""Unpenalised multinomial logistic regression on numeric features.

MLlib's solver is not used because it takes the log of a probability, so a single mislabelled
outlier makes the loss infinite and prevents convergence. Here the loss is computed in log space.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.functions.expressions import array_literal
from foldwood.operators.batches import columns_to_matrix
from foldwood.operators.linear import newton
from foldwood.runtime import checkpoint


@dataclass(frozen=True)
class MultinomialModel:
    """A fitted model with one intercept and coefficient row per label, in ascending label order."""

    features: tuple[str, ...]
    labels: tuple[str, ...]
    intercepts: np.ndarray
    coefficients: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, a struct with one field per label, and ``prediction``.

        Ties go to the smallest label. Probabilities are clipped above 0 to keep their logs finite.
        """
        margins = {
            f"_margin{i}": sum(
                (F.col(name) * weight for name, weight in zip(self.features, weights)),
                F.lit(intercept),
            )
            for i, (intercept, weights) in enumerate(
                zip(self.intercepts.tolist(), self.coefficients.tolist())
            )
        }
        # Subtracting the largest margin keeps the exponentials from overflowing.
        max_margin = F.greatest(*margins)
        odds = {
            f"_odds{i}": F.exp(F.col(name) - max_margin)
            for i, name in enumerate(margins)
        }
        total = F.expr(" + ".join(odds))
        probs = (
            F.greatest(F.col(name) / total, F.lit(sys.float_info.min)).alias(label)
            for name, label in zip(odds, self.labels)
        )
        argmax = F.array_position(F.array(*odds), 1.0).cast("int")
        return (
            df.withColumns(margins)
            .withColumns(odds)
            .select(
                *df.columns,
                F.struct(*probs).alias("probabilities"),
                F.element_at(array_literal(self.labels, "string"), argmax).alias(
                    "prediction"
                ),
            )
        )


def fit_multinomial(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> MultinomialModel:
    """Fit a model on the rows whose label is in ``labels``. Rows must be complete.

    Duplicates are first aggregated into sample weights, so solver passes read only distinct rows.
    """
    features, labels = tuple(features), tuple(sorted(labels))
    # Only differences between classes matter, so the first is the reference class with 0 weights.
    free = np.repeat(np.arange(len(labels)) > 0, len(features) + 1)

    label_index = F.array_position(array_literal(labels, "string"), F.col("label")) - 1
    labelled_df = df.filter(F.col("label").isin(*labels))
    weighted_df = checkpoint(
        labelled_df.groupBy(label_index.alias("label"), *features).agg(
            F.count("*").alias("_n")
        )
    )
    n_rows, mean, stddev = weighted_df.agg(
        F.sum("_n"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if n_rows is None:
        raise EmptyTrainingSetError()
    mean, scale = np.array(mean), newton.safe_reciprocal(np.array(stddev))

    def evaluate_batch(batch: pa.RecordBatch, weights: np.ndarray) -> newton.LossTerms:
        z = np.c_[
            np.ones(batch.num_rows),
            (columns_to_matrix(batch, features).T - mean) * scale,
        ]
        label = batch["label"].to_numpy()
        counts = batch["_n"].to_numpy()
        return _compute_loss_terms(z, label, counts, weights.reshape(len(labels), -1))

    solution, _ = newton.minimise(
        lambda w: newton.aggregate_loss_terms(
            weighted_df, lambda batch: evaluate_batch(batch, w)
        ),
        model=np.zeros(len(free), np.int64),
        n_rows=np.array([n_rows]),
        free=free,
    )
    solution = solution.reshape(len(labels), -1)
    coefficients = solution[:, 1:] * scale
    return MultinomialModel(
        features, labels, solution[:, 0] - coefficients @ mean, coefficients
    )


def _compute_loss_terms(
    z: np.ndarray, label: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> newton.LossTerms:
    """Compute the count-weighted loss, gradient and Hessian. ``weights`` has one row per class."""
    margins = weights @ z.T
    log_probs = margins - np.logaddexp.reduce(margins)
    probs = np.exp(log_probs)
    one_hot = np.arange(len(weights))[:, None] == label
    loss = -np.sum(counts * log_probs, where=one_hot)
    gradient = (counts * (probs - one_hot)) @ z
    hessian = np.block(
        [
            [
                (z.T * (counts * p_i * ((i == j) - p_j))) @ z
                for j, p_j in enumerate(probs)
            ]
            for i, p_i in enumerate(probs)
        ]
    )
    rows, columns = np.triu_indices(weights.size)
    return newton.LossTerms(
        np.r_[0, np.arange(weights.size), rows],
        np.r_[newton.LOSS, np.full(weights.size, newton.GRADIENT), columns],
        np.r_[loss, gradient.ravel(), hessian[rows, columns]],
    )
