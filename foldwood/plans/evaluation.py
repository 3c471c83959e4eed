"""Queries that evaluate external models from their logged predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import filter_labelled_predictions
from foldwood.jobs.balance import INTERVAL_SIZE
from foldwood.operators import metrics
from foldwood.sources.tables import read_table

_MODEL = ("model_id",)


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's full confusion matrix, including zero counts."""
    return metrics.confusion_matrix(_cells(spark, sf_dir), _MODEL)


def accuracy_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's accuracy, 95% confidence interval, and half-width for a batch of 50."""
    intervals = metrics.accuracy_interval(_cells(spark, sf_dir), _MODEL)
    batch_half_width = metrics.half_width(F.col("accuracy"), INTERVAL_SIZE)
    return intervals.withColumn(f"half_width_{INTERVAL_SIZE}", batch_half_width)


def class_recall(spark: SparkSession, sf_dir: str, target: str = "0") -> DataFrame:
    """Return each model's recall for class ``target``."""
    recalls = metrics.class_recall(_cells(spark, sf_dir), target, _MODEL)
    return recalls.withColumnRenamed("recall", f"recall_{target}")


def one_vs_rest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return TP, FP, TN and FN counts per model and class, for both counting methods."""
    return metrics.one_vs_rest_counts(_cells(spark, sf_dir), _MODEL, metrics.COUNTINGS)


def class_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accuracy, precision, specificity, recall and F1 per model and class."""
    return metrics.compute_class_metrics(_cells(spark, sf_dir), _MODEL).drop("counting")


def weighted_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's five support-weighted metrics, for both counting methods."""
    return metrics.compute_weighted_metrics(
        _cells(spark, sf_dir), _MODEL, metrics.COUNTINGS
    )


def mean_fold_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cross-validated model's five weighted measures, averaged equally over its folds."""
    fold_keys = [*_MODEL, "fold"]
    counts = _cells(spark, sf_dir, fold_keys).filter(F.isnotnull("fold"))
    return metrics.average_fold_metrics(
        metrics.compute_weighted_metrics(counts, fold_keys), _MODEL
    )


def _cells(spark: SparkSession, sf_dir: str, by: Sequence[str] = _MODEL) -> DataFrame:
    """Compute confusion counts from the log after deduplicating redelivered predictions."""
    predictions = filter_labelled_predictions(
        read_table(spark, sf_dir, "prediction_log")
    )
    deduplicated = predictions.select(
        "prediction_id", *by, "label", "prediction"
    ).distinct()
    return metrics.compute_confusion_counts(deduplicated, by)
