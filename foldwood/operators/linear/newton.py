"""Newton's method using Spark aggregations, for models that MLlib does not cover.

It converges in few passes, and any number of models can share a pass: tasks compute partial sums of
each model's loss, gradient and Hessian, Spark aggregates them, and all models take a step. All
models' weights are stored in one vector. Hessians have entries only for terms that share a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.operators.batches import partial_sum_by_key

MAX_PASSES = 100
# A model has converged once the predicted decrease in its objective is below this value.
TOLERANCE = 1e-11
LOSS, GRADIENT = -2, -1

# Added to the Hessian's diagonal to keep it nonsingular with constant or collinear terms.
_JITTER = 1e-11
_MAX_SOLVER_STEPS = 500
_SOLVER_TOLERANCE = 1e-14


class LossTerms(NamedTuple):
    """Additive loss, gradient and Hessian entries in coordinate (COO) format.

    ``(row, column)`` indexes the Hessian's upper triangle. The sentinel column ``GRADIENT`` marks
    the gradient for weight ``row``, and ``LOSS`` marks the loss of that weight's model.
    """

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values`` for positive values and 0 otherwise, e.g. to standardise terms."""
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


def minimise(
    loss_fn: Callable[[np.ndarray], LossTerms],
    model: np.ndarray,
    n_rows: np.ndarray,
    free: np.ndarray,
    ridge: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``mean loss + sum(ridge * w**2) / 2``; return the weights and per-model objectives.

    Each ``loss_fn`` call makes one pass over the data. ``model`` maps each weight to its model, and
    weights not marked ``free`` stay at 0. A step that increases an objective is halved and retried.
    """

    def sum_by_model(values: np.ndarray) -> np.ndarray:
        return np.bincount(model, values, len(n_rows))

    weights, step = np.zeros((2, len(model)))
    best_objectives, predicted_gain = np.full((2, len(n_rows)), np.inf)
    for _ in range(MAX_PASSES):
        trial_weights = weights + step
        row, column, value = loss_fn(trial_weights)
        value = value / n_rows[model[row]]
        loss, gradient, diagonal = (
            np.bincount(row, value * (column == kind), len(model))
            for kind in (LOSS, GRADIENT, row)
        )
        objective = sum_by_model(loss + ridge * trial_weights**2 / 2)
        gradient = gradient * free + ridge * trial_weights
        upper_idx = np.flatnonzero(column > row)
        upper_idx = upper_idx[free[row[upper_idx]] & free[column[upper_idx]]]
        upper = LossTerms(row[upper_idx], column[upper_idx], value[upper_idx])
        newton_step = _solve_conjugate_gradient(
            diagonal + ridge + _JITTER, upper, -gradient, model
        )

        improved = objective <= best_objectives
        weights = np.where(improved[model], trial_weights, weights)
        best_objectives = np.fmin(objective, best_objectives)
        step = np.where(improved[model], newton_step, step / 2)
        predicted_gain = (
            np.where(improved, -sum_by_model(gradient * newton_step), predicted_gain)
            / 2
        )
        if np.all(predicted_gain < TOLERANCE):
            return weights, best_objectives
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def aggregate_loss_terms(
    df: DataFrame, loss_fn: Callable[[pa.RecordBatch], LossTerms]
) -> LossTerms:
    """Sum the loss terms of all batches by ``(row, column)`` in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_key(
            (pa.table(loss_fn(batch)._asdict()) for batch in batches), "value"
        )

    partial_sums = df.mapInArrow(
        sum_partition, "row bigint, column bigint, value double"
    )
    totals = partial_sums.groupBy("row", "column").agg(F.sum("value")).toArrow()
    return LossTerms(*(column.to_numpy() for column in totals.columns))


def _solve_conjugate_gradient(
    diagonal: np.ndarray, upper: LossTerms, rhs: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Solve each model's symmetric system by conjugate gradients with a Jacobi preconditioner."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(model, a * b)

    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = dot(residual, direction)
    for _ in range(_MAX_SOLVER_STEPS):
        unconverged = sq_norm > _SOLVER_TOLERANCE * np.maximum(
            initial_sq_norm, TOLERANCE
        )
        if not unconverged.any():
            break
        matvec = diagonal * direction
        matvec += np.bincount(
            upper.row, upper.value * direction[upper.column], len(rhs)
        )
        matvec += np.bincount(
            upper.column, upper.value * direction[upper.row], len(rhs)
        )
        alpha = (sq_norm * safe_reciprocal(unconverged * dot(direction, matvec)))[model]
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        sq_norm, prev_sq_norm = dot(residual, residual / diagonal), sq_norm
        beta = sq_norm * safe_reciprocal(unconverged * prev_sq_norm)
        direction = residual / diagonal + beta[model] * direction
    return solution
