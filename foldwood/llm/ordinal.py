"""Cumulative-link regression on sparse rows: ``P(grade > k) = sigmoid(w . x - thresholds[k])``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwood.llm.fitting import minimise

ROUNDS = 4
STEPS_PER_ROUND = 40
MIN_FEATURE_SCALE = 0.05


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, given one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_ordinal(
    matrix: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an ordinal regression model and return its weights and ascending thresholds.

    ``labels`` must be integers 0, 1, ... with at least two distinct values. Fitting uses
    iteratively reweighted ridge regression: features with larger weights in the previous round are
    penalised less. This approximates a lasso, selecting a few predictive words from a large
    vocabulary.
    """
    active_features = np.flatnonzero(
        np.bincount(matrix.columns, minlength=matrix.shape[1])
    )
    weights = np.zeros(matrix.shape[1])
    scales = np.ones(len(active_features))
    threshold_params = np.zeros(labels.max())
    for _ in range(ROUNDS):
        initial_params = np.append(threshold_params, weights[active_features] / scales)
        fitted_params = _fit_ridge(
            _scale_columns(matrix, active_features, scales),
            labels,
            penalty,
            initial_params,
        )
        threshold_params, scaled_weights = np.split(
            fitted_params, [len(threshold_params)]
        )
        weights = np.zeros(matrix.shape[1])
        weights[active_features] = scaled_weights * scales

        all_scales = np.sqrt(np.abs(weights))
        active_features = np.flatnonzero(
            all_scales > MIN_FEATURE_SCALE * all_scales.max()
        )
        scales = all_scales[active_features]
    return weights, _compute_thresholds(threshold_params)


def _fit_ridge(
    matrix: SparseMatrix, labels: np.ndarray, penalty: float, initial_params: np.ndarray
) -> np.ndarray:
    return minimise(
        lambda params: _loss_and_gradient(params, matrix, labels, penalty),
        initial_params,
        STEPS_PER_ROUND,
    )


def _scale_columns(
    matrix: SparseMatrix, active_features: np.ndarray, scales: np.ndarray
) -> SparseMatrix:
    column_map = np.full(matrix.shape[1], -1, np.int32)
    column_map[active_features] = np.arange(len(active_features))
    is_active = column_map[matrix.columns] >= 0
    columns = column_map[matrix.columns[is_active]]
    values = matrix.values[is_active] * scales.astype(matrix.values.dtype)[columns]
    return SparseMatrix(
        matrix.rows[is_active], columns, values, (matrix.shape[0], len(active_features))
    )


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute ascending thresholds from an unconstrained first value and softplus increments."""
    return np.cumsum(
        np.append(threshold_params[0], np.logaddexp(0, threshold_params[1:]))
    )


def _loss_and_gradient(
    params: np.ndarray, matrix: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient."""
    threshold_params, weights = np.split(params, [labels.max()])
    cutpoints = np.concatenate(
        [[-np.inf], _compute_thresholds(threshold_params), [np.inf]]
    )
    scores = matrix.times(weights)
    lower_margin = scores - cutpoints[labels]
    upper_margin = cutpoints[labels + 1] - scores
    # P(label) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-interval width)).
    width_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), np.finfo(float).tiny)[
        labels
    ]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_factor)
    ).sum()

    width_grad = 1 / width_factor - 1
    cutpoint_grad = np.bincount(
        labels, sigmoid(-lower_margin) + width_grad, len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        labels + 1, sigmoid(-upper_margin) + width_grad, len(cutpoints)
    )
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, sigmoid(threshold_params[1:])
    )
    weight_grad = (
        matrix.column_sums(sigmoid(-upper_margin) - sigmoid(-lower_margin))
        + penalty * weights
    )
    return loss + penalty * (weights**2).sum() / 2, np.append(
        threshold_param_grad, weight_grad
    )
