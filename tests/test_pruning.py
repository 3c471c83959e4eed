"""Tests comparing reduced-error pruning with a recursive reference implementation."""

from __future__ import annotations

import numpy as np
import pytest

from foldwood.cli import main
from foldwood.datasets import TRIAL_FEATURES
from foldwood.errors import EmptyTrainingSetError
from foldwood.operators.trees import routing
from foldwood.operators.trees.classifier import ExactTreeModel
from foldwood.operators.trees.pruning import fit_pruned_tree
from foldwood.plans.inputs import load_training_trials
from foldwood.plans.inputs_sql import TRAINING_TRIALS
from foldwood.runtime import create_local_dataframe
from tests.brute_force import ReferenceTree
from tests.support import assert_same_rows

FEATURES = list(TRIAL_FEATURES)


def train_validation_split(tables):
    trials = tables.sql_frame(f"SELECT * FROM {TRAINING_TRIALS} ORDER BY trial_id")
    return trials[: 7 * len(trials) // 10], trials[7 * len(trials) // 10 :]


def prune_reference_tree(
    tree: ReferenceTree, x: np.ndarray, labels: np.ndarray, path: str = ""
) -> list[tuple]:
    """Prune the subtree at ``path`` using the rows routed to it; return its nodes in pre-order."""
    feature, threshold, counts = tree.nodes[path]
    unpruned_correct, leaf_correct = (
        np.sum(labels == pred) for pred in (tree.predict(x), tree.verdict(path))
    )
    stats = tree.verdict(path), sum(counts.values()), len(labels), unpruned_correct
    if feature is not None:
        mask = x[:, feature] >= threshold
        true_nodes = prune_reference_tree(tree, x[mask], labels[mask], path + "T")
        false_nodes = prune_reference_tree(tree, x[~mask], labels[~mask], path + "F")
        if (split_correct := true_nodes[0][-1] + false_nodes[0][-1]) > leaf_correct:
            return [
                (path, FEATURES[feature], int(threshold), *stats, split_correct),
                *true_nodes,
                *false_nodes,
            ]
    return [(path, None, None, *stats, leaf_correct)]


@pytest.mark.parametrize("page_levels", [routing.PAGE_LEVELS, 3])
def test_pruning_finds_smallest_optimal_subtree(tables, monkeypatch, page_levels):
    monkeypatch.setattr(routing, "PAGE_LEVELS", page_levels)
    monkeypatch.setattr(routing, "BUNDLE_NODES", 50)
    train, holdout = train_validation_split(tables)
    tree = ReferenceTree(train[FEATURES].to_numpy(), train.label)
    expected = prune_reference_tree(
        tree, holdout[FEATURES].to_numpy(), holdout.label.to_numpy()
    )
    assert len(expected) < len(tree.nodes)
    assert_same_rows(tables.query("exact_tree_pruning"), expected)


def test_saved_tree_predictions_match_root_correct_count(sample, tmp_path):
    main(["prune", sample.folder, str(tmp_path / "tree"), "--quiet"])
    nodes = sample.spark.read.parquet(str(tmp_path / "tree"))
    cutoff_id = train_validation_split(sample)[1].trial_id.min()
    holdout = load_training_trials(sample.spark, sample.folder).filter(
        f"trial_id >= {cutoff_id}"
    )
    n_correct = (
        ExactTreeModel(nodes, FEATURES)
        .transform(holdout)
        .filter("prediction = label")
        .count()
    )
    assert n_correct == nodes.filter("node_path = ''").first().n_correct


@pytest.mark.parametrize("rows", [[], [(1, "L", 3), (2, None, 4), (3, "R", None)]])
def test_pruning_raises_on_insufficient_training_rows(spark, rows):
    with pytest.raises(EmptyTrainingSetError):
        fit_pruned_tree(
            create_local_dataframe(spark, rows, "id int, label string, a int"),
            ["a"],
            ["id"],
        )
