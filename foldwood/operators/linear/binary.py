"""Loss, gradient and Hessian sums for the Newton solver in sparse binary logistic regression.

MLlib fits one model at a time, with a dozen or more passes each, which does not scale to a model
per fold, variant or group. Each row here stores its numeric features and one term per categorical
feature, regardless of cardinality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foldwood.operators.batches import factorise_keys
from foldwood.operators.linear.newton import GRADIENT, LOSS, LossTerms


class DesignMatrix:
    """Labelled sparse rows, where ``terms[row]`` holds the weight indices for ``values[row]``.

    Each row has one entry per column, in ascending term order. Rows with the same sparsity pattern
    are aggregated together.
    """

    def __init__(self, terms: np.ndarray, values: np.ndarray, labels: np.ndarray):
        pattern = factorise_keys(
            pa.table(list(terms.T), [str(n) for n in range(terms.shape[1])])
        )
        self._order = np.argsort(pattern, kind="stable")
        self._starts = np.flatnonzero(np.diff(pattern[self._order], prepend=-1))
        self._terms = np.ascontiguousarray(terms[self._order].T)
        self._values = np.ascontiguousarray(values[self._order].T)
        self._labels = labels[self._order]

        triu_rows, triu_cols = np.triu_indices(terms.shape[1])
        self._products = self._values[triu_rows] * self._values[triu_cols]
        patterns = self._terms[:, self._starts].astype(np.int64)
        sentinels = np.full_like(patterns[:1], LOSS), np.full_like(patterns, GRADIENT)
        rows = np.concatenate([patterns[:1], patterns, patterns[triu_rows]]).ravel()
        columns = np.concatenate([*sentinels, patterns[triu_cols]]).ravel()
        self._places = factorise_keys(pa.table({"row": rows, "column": columns}))
        _, unique_indices = np.unique(self._places, return_index=True)
        self._rows = rows[unique_indices]
        self._columns = columns[unique_indices]

    def sums(
        self, weights: np.ndarray, counts: np.ndarray | None = None, shift: int = 0
    ) -> LossTerms:
        """Compute loss terms, weighting rows by ``counts`` and offsetting indices by ``shift``."""
        counts = 1.0 if counts is None else counts[self._order]
        margins = (weights[shift:][self._terms] * self._values).sum(axis=0)
        softplus = np.logaddexp(0.0, margins)
        probs = np.exp(margins - softplus)
        parts = [
            ((softplus - self._labels * margins) * counts)[None],
            self._values * ((probs - self._labels) * counts),
            self._products * (probs * (1.0 - probs) * counts),
        ]
        values = np.concatenate(
            [np.add.reduceat(part, self._starts, axis=1) for part in parts]
        )
        columns = self._columns + shift * (self._columns >= 0)
        return LossTerms(
            self._rows + shift, columns, np.bincount(self._places, values.ravel())
        )
