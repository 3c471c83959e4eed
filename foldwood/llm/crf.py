"""Batched forward-backward algorithm for linear-chain CRFs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwood.llm.texts import sizes_to_offsets, ranges


class Posterior(NamedTuple):
    """Label marginals, plus expected transition counts and log partition summed over sequences."""

    marginals: np.ndarray
    expected_transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior for a batch of sequences concatenated in ``scores[label, position]``.

    Sequence i spans ``offsets[i]:offsets[i + 1]``. ``transitions[a, b]`` is the score of label b
    following label a. Sequences are sorted longest first and processed together, so the Python
    loop runs once per position of the longest sequence.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    order = starts[ranges(0 * n_active, n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    step_offsets = sizes_to_offsets(n_active)
    steps = [
        (
            slice(step_offsets[t - 1], step_offsets[t - 1] + n_active[t]),
            slice(step_offsets[t], step_offsets[t + 1]),
        )
        for t in range(1, len(n_active))
    ]

    max_scores = scores.max(axis=0)
    emissions = np.exp(scores - max_scores).take(order, axis=1)
    exp_transitions = np.exp(transitions)
    scales = emissions.sum(axis=0)
    forward = emissions / scales
    for prev, curr in steps:
        unnormalised = (exp_transitions.T @ forward[:, prev]) * emissions[:, curr]
        scales[curr] = unnormalised.sum(axis=0)
        forward[:, curr] = unnormalised / scales[curr]

    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        message = emissions[:, curr] * backward[:, curr] / scales[curr]
        backward[:, prev] = exp_transitions @ message
        pair_sums += forward[:, prev] @ message.T

    marginals = np.empty_like(forward)
    marginals[:, order] = forward * backward
    return Posterior(
        marginals,
        pair_sums * exp_transitions,
        float(np.log(scales).sum() + max_scores.sum()),
    )
