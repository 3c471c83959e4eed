"""L-BFGS optimiser for the two small text models, which are fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 6
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKING_STEPS = 40


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. The objective must return its value and gradient."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + SUFFICIENT_DECREASE * _dot(gradient, step):
                break
            step = step / 2
        else:
            return params
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        if value - new_value <= tolerance * abs(value):
            return params + step
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.sqrt(_dot(vector, vector)), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - _dot(grad_diff, vector) / _dot(step, grad_diff)) * step
        )
    return vector


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Unlike a multithreaded BLAS dot product, this sums in the same order on every machine.
    return float((a * b).sum())
