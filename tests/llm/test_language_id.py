"""Tests for the CRF forward-backward algorithm used in language identification."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest
from pytest import approx
from foldwood.llm.crf import forward_backward


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 5, 8])
    marginals = np.zeros((3, 8))
    expected_transitions = np.zeros((3, 3))
    log_partition = 0.0
    for start, stop in zip(offsets, offsets[1:]):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=len(positions))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(
            emissions[paths, positions].sum(axis=1) + transition_scores.sum(axis=1)
        )
        log_partition += np.log(path_weights.sum())
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    result = forward_backward(emissions, offsets, transitions)
    assert result.marginals == approx(
        marginals
    ) and result.expected_transitions == approx(expected_transitions)
    assert result.log_partition == approx(log_partition)
