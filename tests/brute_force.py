"""Brute-force reference implementations of the models and metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

CATEGORICAL_FEATURES = ("sex", "embarked")


class ReferenceTree:
    """A Gini decision tree that evaluates every candidate split on every row. ``nodes`` maps a
    path to ``(feature, threshold, Counter of labels)``."""

    def __init__(self, x: np.ndarray, labels: Sequence, max_depth: int | None = None):
        self.nodes = {}
        self._grow(np.asarray(x, float), np.asarray(labels, object), "", max_depth)

    def path_of(self, row: Sequence[float]) -> str:
        path = ""
        while self.nodes[path][0] is not None:
            feature, threshold, _ = self.nodes[path]
            path += "T" if row[feature] >= threshold else "F"
        return path

    def verdict(self, path: str):
        counts = self.nodes[path][2]
        return min(counts, key=lambda label: (-counts[label], label))

    def predict(self, x: np.ndarray) -> list:
        return [self.verdict(self.path_of(row)) for row in x]

    def records(self, features: Sequence[str]) -> list[tuple]:
        return [
            (path, label, n, None if feature is None else features[feature], threshold)
            for path, (feature, threshold, counts) in self.nodes.items()
            for label, n in counts.items()
        ]

    def _grow(
        self, x: np.ndarray, labels: np.ndarray, path: str, max_depth: int | None
    ) -> None:
        counts = Counter(labels)
        candidates = []
        if len(counts) > 1 and len(path) != max_depth:
            for feature in range(x.shape[1]):
                thresholds = np.unique(x[:, feature])[1:]
                gains = split_gains(x[:, feature] >= thresholds[:, None], labels)
                candidates += [
                    (round(g, 12), feature, t)
                    for g, t in zip(gains, thresholds.tolist())
                ]
        gain, feature, threshold = max(candidates, default=(0, None, None))
        if gain <= 0:
            self.nodes[path] = (None, None, counts)
            return
        self.nodes[path] = (feature, threshold, counts)
        split_mask = x[:, feature] >= threshold
        self._grow(x[split_mask], labels[split_mask], path + "T", max_depth)
        self._grow(x[~split_mask], labels[~split_mask], path + "F", max_depth)


def split_gains(split_masks: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the Gini gain for each row of the Boolean matrix ``split_masks``."""
    one_hot = np.array([labels == label for label in set(labels)], float).T

    def weighted_impurity(counts: np.ndarray) -> np.ndarray:
        n = counts.sum(axis=-1)
        return (
            n / len(labels) * (1 - np.sum(counts**2, axis=-1) / np.maximum(n, 1) ** 2)
        )

    parent_counts = one_hot.sum(axis=0)
    true_counts = split_masks @ one_hot
    child_impurity = weighted_impurity(true_counts) + weighted_impurity(
        parent_counts - true_counts
    )
    return (weighted_impurity(parent_counts) - child_impurity).tolist()


def assign_chunks(n_rows: int, n_chunks: int) -> np.ndarray:
    chunks = np.array_split(np.arange(n_rows), n_chunks)
    return np.repeat(np.arange(n_chunks), [len(chunk) for chunk in chunks])


def compute_weighted_metrics(
    labels: Sequence, predictions: Sequence, counting: str = "standard"
) -> list:
    """Return per-class accuracy, precision, specificity, recall and F1, averaged by support."""
    labels = np.array(labels, object)
    predictions = np.array(predictions, object)
    weighted_sums = np.zeros(5)
    for target, support in Counter(labels).items():
        is_target = labels == target
        positive = predictions == (target if counting == "standard" else labels)
        masks = (
            is_target & positive,
            ~is_target & ~positive,
            ~is_target & positive,
            is_target & ~positive,
        )
        tp, tn, fp, fn = (int(mask.sum()) + (counting != "standard") for mask in masks)
        ratios = [(tp + tn, fp + fn), (tp, fp), (tn, fp), (tp, fn), (2 * tp, fp + fn)]
        weighted_sums += [
            support * correct / (correct + errors) if correct else 0
            for correct, errors in ratios
        ]
    return (weighted_sums / len(labels)).tolist()


def design(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    """Build the design matrix for ``df``. Rows with a category unseen in ``train_df`` are NaN."""
    columns, unseen_mask = {}, np.zeros(len(df), bool)
    for name in features:
        if name in CATEGORICAL_FEATURES:
            counts = Counter(train_df[name])
            for value in sorted(counts, key=lambda v: (-counts[v], v))[:-1]:
                columns[f"{name}={value}"] = df[name] == value
            unseen_mask |= ~df[name].isin(list(counts)).to_numpy()
        else:
            columns[name] = df[name]
    encoded_df = pd.DataFrame(columns).astype(float)
    encoded_df[unseen_mask] = np.nan
    return encoded_df


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def log_loss(log_odds: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y == 1, -log_odds, log_odds))))


def objective(
    x, y, weights: np.ndarray, penalty: float = 0.0, l1_ratio: float = 0.0
) -> float:
    """Return the mean log loss plus the elastic-net penalty. ``weights[0]`` is the intercept."""
    x = np.asarray(x)
    scaled_weights = weights[1:] * x.std(axis=0, ddof=1)
    reg_term = (
        l1_ratio * np.abs(scaled_weights).sum()
        + (1 - l1_ratio) / 2 * np.square(scaled_weights).sum()
    )
    return log_loss(weights[0] + x @ weights[1:], np.asarray(y)) + penalty * reg_term


def fit_logistic(x, y, penalty: float = 0.0, l1_ratio: float = 0.0) -> np.ndarray:
    """Fit a logistic regression and return the weights that minimise ``objective``.

    Unpenalised fits use iteratively reweighted least squares. Penalised fits use accelerated
    proximal gradient descent.
    """
    x, y = np.asarray(x), np.asarray(y, float)
    has_variance = np.ptp(x, axis=0) > 0
    inv_std = has_variance / np.where(has_variance, x.std(axis=0, ddof=1), 1)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) * inv_std])
    w = np.zeros(z.shape[1])
    if penalty == 0:
        for _ in range(25):
            p = np.clip(chance(z @ w), 1e-15, 1 - 1e-15)
            sqrt_variance = np.sqrt(p * (1 - p))
            w += np.linalg.lstsq(
                z * sqrt_variance[:, None], (y - p) / sqrt_variance, rcond=1e-10
            )[0]
    else:
        step_size = 4 * len(z) / np.linalg.norm(z, 2) ** 2
        w_prev = w
        for step in range(6_000):
            w, w_prev = w + step / (step + 3) * (w - w_prev), w
            w -= step_size * ((chance(z @ w) - y) @ z) / len(z)
            soft_thresholded = np.maximum(
                np.abs(w[1:]) - step_size * penalty * l1_ratio, 0
            )
            w[1:] = (
                np.sign(w[1:])
                * soft_thresholded
                / (1 + step_size * penalty * (1 - l1_ratio))
            )
    coefficients = w[1:] * inv_std
    return np.r_[w[0] - x.mean(axis=0) @ coefficients, coefficients]


def predict_survival_probabilities(
    train_df: pd.DataFrame, df: pd.DataFrame, features: Sequence[str]
):
    """Return maximum-likelihood probabilities (NaN for unseen categories) and the training loss."""
    x = design(train_df, train_df, features)
    weights = fit_logistic(x, train_df.label)
    log_odds = weights[0] + design(train_df, df, features).to_numpy() @ weights[1:]
    return chance(log_odds), objective(x, train_df.label, weights)


def has_one_sided_category(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Flag rows with a category that has only one label in training, so the MLE is undefined."""
    n_labels = (
        df[name].map(train_df.groupby(name).label.nunique())
        for name in CATEGORICAL_FEATURES
    )
    return np.any([n == 1 for n in n_labels], axis=0)
