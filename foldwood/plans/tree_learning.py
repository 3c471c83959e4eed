"""Queries that search for splits, grow exact trees and cross-validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import PASSENGER_NUMBERS, TRIAL_FEATURES
from foldwood.jobs.balance import FOLDS, TRAIN_ONLY_CHUNKS, save_pruned_tree
from foldwood.operators import metrics
from foldwood.operators.prepare import drop_incomplete
from foldwood.operators.trees import binning, splits, validation
from foldwood.operators.trees.classifier import ExactTreeClassifier
from foldwood.operators.trees.growth import grow_trees
from foldwood.operators.trees.leaves import explode_class_counts
from foldwood.operators.trees.rules import tree_rules
from foldwood.plans.inputs import (
    build_passenger_folds,
    load_training_passengers,
    load_training_trials,
    build_trial_folds,
)
from foldwood.runtime import log_report, new_output_path
from foldwood.sources.tables import read_table

ABLATION_FOLDS = 5


def split_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all exact split candidates for the numeric passenger features."""
    return splits.split_candidates(
        load_training_passengers(spark, sf_dir), PASSENGER_NUMBERS
    )


def approx_candidate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate threshold counts per route and feature, to choose between exact and binned trees."""
    passengers = load_training_passengers(spark, sf_dir)
    return splits.approx_candidate_counts(passengers, PASSENGER_NUMBERS, ["route_id"])


def split_gains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gini gain on the survival label for every numeric passenger feature split."""
    return splits.split_gains(
        load_training_passengers(spark, sf_dir), PASSENGER_NUMBERS
    )


def best_split_by_rig(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the highest-gain split for each rig's trials."""
    return splits.find_best_split(
        load_training_trials(spark, sf_dir), TRIAL_FEATURES, ["rig_id"]
    )


def binned_split_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute thresholds for 32 roughly equal-frequency bins per numeric passenger feature."""
    return binning.compute_bin_thresholds(
        load_training_passengers(spark, sf_dir), PASSENGER_NUMBERS
    )


def binned_best_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best bin threshold per feature, as a cheap approximation of the exact search."""
    passengers = load_training_passengers(spark, sf_dir)
    return binning.find_best_binned_splits(passengers, PASSENGER_NUMBERS)


def exact_tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train one unpruned tree on all trials and return one row per node and label."""
    return explode_class_counts(
        grow_trees(load_training_trials(spark, sf_dir), TRIAL_FEATURES)
    )


def exact_tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unpruned trial tree as rules: a SQL filter per node and class counts per leaf."""
    model = ExactTreeClassifier(inputCols=TRIAL_FEATURES).fit(
        load_training_trials(spark, sf_dir)
    )
    return tree_rules(model.nodes)


def exact_tree_continuous(
    spark: SparkSession, sf_dir: str, max_depth: int | None = 5
) -> DataFrame:
    """Train the survival tree without binning, evaluating every distinct age and fare."""
    passengers = load_training_passengers(spark, sf_dir)
    return explode_class_counts(
        grow_trees(passengers, PASSENGER_NUMBERS, max_depth=max_depth)
    )


def exact_tree_per_rig(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an unpruned tree for each rig and return one row per rig, node and label."""
    nodes = grow_trees(load_training_trials(spark, sf_dir), TRIAL_FEATURES, ["rig_id"])
    return explode_class_counts(nodes, ["rig_id"])


def exact_tree_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify unlabelled trials with a tree trained on the labelled ones."""
    trials = read_table(spark, sf_dir, "balance_trials")
    model = ExactTreeClassifier(inputCols=TRIAL_FEATURES).fit(trials)
    unlabelled = drop_incomplete(trials.filter(F.isnull("label")), TRIAL_FEATURES)
    return model.transform(unlabelled.select("trial_id", *TRIAL_FEATURES)).drop(
        *TRIAL_FEATURES
    )


def cross_validation_fold_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact tree's size and five evaluation metrics for each of 100 folds."""
    folds = build_trial_folds(spark, sf_dir, FOLDS, TRAIN_ONLY_CHUNKS)
    return validation.compute_fold_metrics(folds, TRIAL_FEATURES).drop("counting")


def exact_tree_continuous_cross_validation(
    spark: SparkSession, sf_dir: str, n_folds: int = FOLDS, max_depth: int | None = 5
) -> DataFrame:
    """Report the unbinned survival tree's size, fit and five metrics per fold (100 by default)."""
    folds = build_passenger_folds(spark, sf_dir, n_folds, TRAIN_ONLY_CHUNKS)
    report = validation.fold_report(folds, PASSENGER_NUMBERS, max_depth=max_depth).drop(
        "counting"
    )
    log_report("Means over the folds", metrics.average_fold_metrics(report))
    return report


def exact_tree_pruning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a tree on the first 70% of trials and prune it using later trials for validation."""
    trials = read_table(spark, sf_dir, "balance_trials")
    return save_pruned_tree(trials, new_output_path(spark, "pruned-tree")).nodes.drop(
        "class_counts"
    )


def out_of_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold predictions for all labelled trials, to help detect label errors."""
    folds = build_trial_folds(spark, sf_dir, FOLDS)
    return validation.out_of_fold_predictions(folds, TRIAL_FEATURES, ["trial_id"])


def tree_depth_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact tree's 100-fold accuracy for each maximum depth and flag the best."""
    return validation.cross_validate_depths(
        build_trial_folds(spark, sf_dir, FOLDS), TRIAL_FEATURES
    )


def exact_tree_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each trial feature adds to the exact tree's cross-validated recall of each class."""
    return validation.feature_ablation(
        build_trial_folds(spark, sf_dir, ABLATION_FOLDS), TRIAL_FEATURES
    )
