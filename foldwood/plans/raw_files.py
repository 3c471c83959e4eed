"""Queries that ingest raw text lines and run end-to-end jobs on them."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import TRIAL_FEATURES, parse_binary_samples
from foldwood.functions.vectors import stored_entries
from foldwood.jobs import balance, correlation, csv_prediction, ingest, sparse, survival
from foldwood.operators import pipelines
from foldwood.operators.correlation import sparse_correlations
from foldwood.operators.linear.elastic_net import CONVERGENCE_MAX_ITERATIONS
from foldwood.runtime import checkpoint, new_output_path
from foldwood.sources.csv_files import infer_column_types
from foldwood.sources.tables import read_line_table
from foldwood.sources.text_files import LINE_KEYS

SWEPT_PENALTIES = (0.3, 0.1, 0.03, 0.01)


def manifest_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest passenger CSVs and return each non-header line's parse status and typed fields."""
    lines = read_line_table(spark, sf_dir, "manifest_lines")
    result = ingest.ingest_manifests(spark, lines, new_output_path(spark, "manifests"))
    return result.lines.drop("line_text")


def manifest_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its lines, to detect schema drift."""
    return infer_column_types(read_line_table(spark, sf_dir, "manifest_lines"))


def balance_rows_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest trial lines and return each with its parse status, numbering valid rows in order."""
    lines = read_line_table(spark, sf_dir, "balance_lines")
    result = ingest.ingest_trials(spark, lines, new_output_path(spark, "trials"))
    return result.lines.select(
        *LINE_KEYS, "status", "row_position", "label", *TRIAL_FEATURES
    )


def sparse_vectors_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest LIBSVM lines and return one row per stored entry.

    An empty vector produces a single row with position -1.
    """
    lines = read_line_table(spark, sf_dir, "sparse_lines")
    vectors = ingest.ingest_sparse_vectors(
        spark, lines, new_output_path(spark, "vectors")
    ).rows
    return vectors.select(
        *LINE_KEYS,
        F.inline_outer(stored_entries(F.col("features"))),
        "label",
        F.unwrap_udt("features")["size"].alias("width"),
    ).fillna({"position": -1})


def survival_logistic_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression on raw manifests and return its holdout confusion matrix."""
    return _compute_holdout_confusion(spark, sf_dir, pipelines.logistic_regression())


def survival_tree_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a binned depth-5 tree on raw manifests and return its holdout confusion matrix."""
    return _compute_holdout_confusion(spark, sf_dir, pipelines.binned_tree())


def survival_feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each numeric feature's effect on the tree's class-0 recall, using raw manifests."""
    report = survival.run_ablation(
        spark, read_line_table(spark, sf_dir, "manifest_lines")
    )
    return report.select(
        "feature",
        "mean_value",
        "n_usable",
        "n_test",
        "base_recall",
        "ablated_recall",
        "recall_change",
        "importance",
        "ablated_accuracy",
    )


def survival_csv_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict survival for each unlabelled line in the raw manifests."""
    lines = read_line_table(spark, sf_dir, "manifest_lines")
    output_path = new_output_path(spark, "predictions")
    return csv_prediction.predict_unlabelled(spark, lines, output_path).predictions


def csv_correlation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-file and overall correlations of the raw CSV columns inferred as numeric."""
    lines = read_line_table(spark, sf_dir, "manifest_lines")
    return correlation.correlate_csv(spark, lines, per_file=True)


def balance_tree_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the exact tree on raw trials.

    Return the mean metrics over 100 folds under both counting methods.
    """
    lines = read_line_table(spark, sf_dir, "balance_lines")
    return balance.run_cross_validation(spark, lines).summary


def balance_fold_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics for each of the 100 folds, to find row ranges where the tree underperforms."""
    lines = read_line_table(spark, sf_dir, "balance_lines")
    return balance.run_cross_validation(spark, lines).folds


def balance_correlation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of the four features in the raw trials, for a heatmap."""
    return balance.run_correlation(
        spark, read_line_table(spark, sf_dir, "balance_lines")
    )


def sparse_elastic_net_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an elastic net on LIBSVM lines for ten iterations and return its coefficients.

    The intercept is at position -1.
    """
    coefficients = sparse.run_elastic_net(
        spark, read_line_table(spark, sf_dir, "sparse_lines")
    )
    return coefficients.select("position", "coefficient", "n_samples", "objective")


def elastic_net_penalty_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return converged coefficients at decreasing penalties, to see which features are selected."""
    lines = read_line_table(spark, sf_dir, "sparse_lines")
    coefficients = sparse.run_elastic_net(
        spark, lines, SWEPT_PENALTIES, max_iterations=CONVERGENCE_MAX_ITERATIONS
    )
    return coefficients.select(
        "penalty", "position", "coefficient", "n_selected", "objective"
    )


def sparse_elastic_net_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every sparse sample with the converged model, to find misclassifications."""
    return sparse.run_sample_scoring(
        spark, read_line_table(spark, sf_dir, "sparse_lines")
    )


def sparse_feature_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the sparse features, including the label at position -1."""
    samples = parse_binary_samples(read_line_table(spark, sf_dir, "sparse_lines"))
    return sparse_correlations(checkpoint(samples.drop(*LINE_KEYS)))


def _compute_holdout_confusion(
    spark: SparkSession, sf_dir: str, classifier: Estimator
) -> DataFrame:
    lines = read_line_table(spark, sf_dir, "manifest_lines")
    return survival.run_holdout(spark, lines, classifier).confusion.select(
        "label",
        "prediction",
        "n",
        "n_usable",
        "n_test",
        "n_unseen",
        "accuracy",
        "recall_0",
    )
