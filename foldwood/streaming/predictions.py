"""Streaming quality metrics for the models that write to the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import filter_labelled_predictions
from foldwood.functions.expressions import utc_date
from foldwood.operators.metrics import half_width
from foldwood.sources.stored_table import StoredTable
from foldwood.streaming.runner import StreamJob, start


def confusion_counts(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``count_confusions`` maintains in ``folder``."""

    def merge(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("model_id", "label", "prediction").agg(
            F.sum("n").alias("n"), F.max("last_scored_at").alias("last_scored_at")
        )

    schema = "model_id bigint, label string, prediction string, n bigint, last_scored_at timestamp"
    return StoredTable(spark, f"{folder}/confusion_counts", schema, merge)


def daily_accuracy(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``track_daily_accuracy`` maintains in ``folder``."""

    def merge(counts_df: DataFrame) -> DataFrame:
        n, n_correct = F.sum("n"), F.sum("n_correct")
        return counts_df.groupBy("model_id", "score_date").agg(
            n.alias("n"),
            n_correct.alias("n_correct"),
            (n_correct / n).alias("accuracy"),
            half_width(n_correct / n, n).alias("half_width"),
        )

    schema = """model_id bigint, score_date date, n bigint, n_correct bigint, accuracy double,
        half_width double"""
    return StoredTable(spark, f"{folder}/daily_accuracy", schema, merge)


def count_confusions(
    log: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain each model's confusion matrix, with the latest scoring time for each cell."""
    table = confusion_counts(log.sparkSession, folder)
    updates_df = _deduplicate_predictions(log).selectExpr(
        "model_id", "label", "prediction", "1L AS n", "scored_at AS last_scored_at"
    )
    return StreamJob(start(updates_df, table.upsert, folder, interval), table)


def track_daily_accuracy(
    log: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Track accuracy per model and UTC day. Late predictions update the day they were scored."""
    table = daily_accuracy(log.sparkSession, folder)
    updates_df = _deduplicate_predictions(log).select(
        "model_id",
        utc_date("scored_at").alias("score_date"),
        F.expr("1L AS n"),
        F.expr("bigint(label = prediction) AS n_correct"),
    )
    return StreamJob(start(updates_df, table.upsert, folder, interval), table)


def _deduplicate_predictions(log: DataFrame) -> DataFrame:
    # No watermark is set because a prediction can be redelivered arbitrarily late.
    return (
        filter_labelled_predictions(log).drop("fold").dropDuplicates(["prediction_id"])
    )
