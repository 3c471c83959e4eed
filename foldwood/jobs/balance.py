"""From balance trials to a cross-validated or a pruned exact tree, and a correlation matrix."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import TRIAL_FEATURES, parse_trial_lines
from foldwood.operators import metrics
from foldwood.operators.correlation import correlation_matrix
from foldwood.operators.folds import contiguous_folds
from foldwood.operators.profile import get_numeric_columns
from foldwood.operators.trees.classifier import ExactTreeModel
from foldwood.operators.trees.pruning import TRAIN_FRACTION, fit_pruned_tree
from foldwood.operators.trees.validation import compute_fold_metrics
from foldwood.runtime import cached, log_report
from foldwood.sources.ingest import get_accepted_rows
from foldwood.sources.text_files import (
    LINE_KEYS,
    LineSource,
    load_lines,
    load_unnumbered_lines,
)

FOLDS = 100
TRAIN_ONLY_CHUNKS = 1
# The confidence interval describes the expected accuracy on a batch of this many new trials.
INTERVAL_SIZE = 50


@dataclass(frozen=True)
class CrossValidationReport:
    """Per-fold metrics (``folds``) and their means with a confidence interval (``summary``)."""

    folds: DataFrame
    summary: DataFrame


def run_cross_validation(
    spark: SparkSession,
    source: LineSource,
    n_folds: int = FOLDS,
    train_only_chunks: int = TRAIN_ONLY_CHUNKS,
    z: float = metrics.Z_95,
    interval_size: int = INTERVAL_SIZE,
) -> CrossValidationReport:
    """Cross-validate the unlimited-depth exact tree on contiguous folds of the valid rows."""
    with cached(
        get_accepted_rows(load_lines(spark, source, parse_trial_lines))
    ) as trials:
        folds = contiguous_folds(trials, LINE_KEYS, n_folds, train_only_chunks)
        fold_metrics = compute_fold_metrics(folds, TRIAL_FEATURES, metrics.COUNTINGS)
    log_report("Measures per fold", fold_metrics.orderBy("counting", "fold"))
    summary = metrics.average_fold_metrics(fold_metrics, ["counting"]).select(
        "counting",
        F.lit(folds.n_rows).cast("bigint").alias("n_rows"),
        *metrics.METRIC_FORMULAS,
        metrics.half_width(F.col("accuracy"), interval_size, z).alias("half_width"),
    )
    return CrossValidationReport(fold_metrics, summary)


def save_pruned_tree(
    trials: DataFrame, output: str, train_fraction: Fraction = TRAIN_FRACTION
) -> ExactTreeModel:
    """Fit a tree on the earlier trials, prune it on the later ones, and save it to ``output``."""
    nodes = fit_pruned_tree(trials, TRIAL_FEATURES, ["trial_id"], train_fraction).nodes
    nodes.write.parquet(output)
    saved_nodes = trials.sparkSession.read.schema(nodes.schema).parquet(output)
    return ExactTreeModel(saved_nodes, [*TRIAL_FEATURES])


def run_correlation(spark: SparkSession, source: LineSource) -> DataFrame:
    """Compute the correlation matrix of the numeric columns over the valid rows."""
    trials = get_accepted_rows(parse_trial_lines(load_unnumbered_lines(spark, source)))
    return correlation_matrix(trials, get_numeric_columns(trials, exclude=LINE_KEYS))
