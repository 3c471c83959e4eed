"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwood.runtime import new_output_path
from foldwood.sources.tables import read_rig_trees, read_table, stream_table
from foldwood.streaming import passengers, predictions, trials


def stream_manifest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest successfully parsed manifest record for each passenger."""
    lines = stream_table(spark, sf_dir, "manifest_lines")
    return passengers.upsert_manifests(
        lines, new_output_path(spark, "manifest-stream")
    ).result()


def stream_passenger_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the survival score for each new passenger's latest message."""
    training_df = read_table(spark, sf_dir, "passengers")
    feed = stream_table(spark, sf_dir, "passenger_feed")
    return passengers.score_feed(
        training_df, feed, new_output_path(spark, "scoring-stream")
    ).result()


def stream_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running confusion counts for each model."""
    log_stream = stream_table(spark, sf_dir, "prediction_log")
    return predictions.count_confusions(
        log_stream, new_output_path(spark, "confusion-stream")
    ).result()


def stream_daily_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each model's daily accuracy and 95% confidence interval, to detect degradation."""
    log_stream = stream_table(spark, sf_dir, "prediction_log")
    return predictions.track_daily_accuracy(
        log_stream, new_output_path(spark, "accuracy-stream")
    ).result()


def stream_tree_monitoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily predictions and correct predictions for each rig's stored tree."""
    trees = read_rig_trees(spark, sf_dir)
    trial_stream = stream_table(spark, sf_dir, "balance_trials")
    return trials.monitor_trees(
        trees, trial_stream, new_output_path(spark, "monitoring-stream")
    ).result()


def stream_split_gains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the gain of each candidate root split on the labelled trials and flag the best."""
    trial_stream = stream_table(spark, sf_dir, "balance_trials")
    return trials.track_split_gains(
        trial_stream, new_output_path(spark, "gains-stream")
    ).result()
