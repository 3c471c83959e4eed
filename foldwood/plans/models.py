"""Queries that fit and evaluate logistic regressions and binned trees on the typed tables."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import (
    PASSENGER_FEATURES,
    PASSENGER_NUMBERS,
    TRIAL_FEATURES,
    TRIAL_LABELS,
)
from foldwood.jobs import scoring
from foldwood.operators import holdout, pipelines, profile, roc
from foldwood.operators.linear import multinomial, per_group, validation
from foldwood.operators.prepare import drop_incomplete, with_test_flag
from foldwood.plans.inputs import build_passenger_folds, load_training_passengers
from foldwood.runtime import new_output_path
from foldwood.sources.tables import read_table

VALIDATION_FOLDS = 10
ABLATION_FOLDS = 5


def logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the survival model on all valid passengers and return its named coefficients."""
    training_set = pipelines.TrainingSet(
        load_training_passengers(spark, sf_dir), PASSENGER_FEATURES
    )
    model = training_set.fit(pipelines.logistic_regression())
    return pipelines.get_named_coefficients(spark, model).withColumns(
        {
            "n_rows": F.lit(training_set.n_rows).cast("bigint"),
            "log_loss": F.lit(pipelines.get_training_loss(model.stages[-1])),
        }
    )


def binned_tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the binned depth-5 survival tree on all valid passengers and return its nodes."""
    passengers = load_training_passengers(spark, sf_dir)
    model = pipelines.fit_pipeline(
        passengers, PASSENGER_FEATURES, pipelines.binned_tree()
    )
    return pipelines.binned_tree_nodes(spark, model).withColumnRenamed(
        "n_positive", "n_survived"
    )


def logistic_holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all valid passengers with a logistic regression fitted on the training split."""
    return _holdout_scores(spark, sf_dir, pipelines.logistic_regression(), "log_odds")


def tree_holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all valid passengers with a binned tree fitted on the training split."""
    return _holdout_scores(spark, sf_dir, pipelines.binned_tree(), "leaf_id")


def survival_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and per-class recall using each test row's probability as the threshold."""
    classifier = pipelines.logistic_regression()
    _, scored = holdout.fit_and_score(
        _split(spark, sf_dir), PASSENGER_FEATURES, classifier
    )
    return roc.roc_point_per_row(scored.filter("is_test"), ["passenger_id"])


def logistic_vs_tree_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare logistic regression and the binned tree on the same test set."""
    split_df = _split(spark, sf_dir)
    classifiers = {
        "logistic": pipelines.logistic_regression(),
        "tree": pipelines.binned_tree(),
    }
    results = holdout.compare_classifiers(split_df, PASSENGER_FEATURES, classifiers)
    return results.select(
        "model", profile.row_count(split_df).alias("n_rows"), *results.columns[1:]
    )


def saved_model_batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the survival model, reload it, and write a score for each new passenger message."""
    output_dir = new_output_path(spark, "batch-scoring")
    model = scoring.load_or_fit_survival_model(
        read_table(spark, sf_dir, "passengers"), f"{output_dir}/model"
    )
    feed = read_table(spark, sf_dir, "passenger_feed")
    return scoring.score_messages(model, feed, f"{output_dir}/scores")


def logistic_per_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an L2-regularised survival model for each route that has both classes."""
    passengers = load_training_passengers(spark, sf_dir)
    return per_group.fit_per_group(passengers, PASSENGER_FEATURES, ["route_id"])


def logistic_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the survival model on ten contiguous folds, encoding categories per fold."""
    folds = build_passenger_folds(spark, sf_dir, VALIDATION_FOLDS)
    return validation.fold_report(folds, PASSENGER_FEATURES)


def logistic_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each numeric feature adds to the survival model's cross-validated class-0 recall."""
    folds = build_passenger_folds(spark, sf_dir, ABLATION_FOLDS)
    return validation.feature_ablation(folds, PASSENGER_FEATURES, PASSENGER_NUMBERS)


def balance_multiclass_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class probabilities (left, balanced, right) of each complete trial."""
    trials = drop_incomplete(
        read_table(spark, sf_dir, "balance_trials"), TRIAL_FEATURES
    )
    model = multinomial.fit_multinomial(trials, TRIAL_FEATURES, TRIAL_LABELS)
    prob_cols = (
        F.col("probabilities")[label].alias(f"p_{label.lower()}")
        for label in TRIAL_LABELS
    )
    return model.score(trials).select("trial_id", "label", *prob_cols, "prediction")


def _split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_test_flag(load_training_passengers(spark, sf_dir), ["passenger_id"])


def _holdout_scores(
    spark: SparkSession, sf_dir: str, classifier: Estimator, detail: str
) -> DataFrame:
    _, scored = holdout.fit_and_score(
        _split(spark, sf_dir), PASSENGER_FEATURES, classifier
    )
    return scored.select(
        "passenger_id", "label", "is_test", detail, "probability", "prediction"
    )
