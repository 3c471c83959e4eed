"""Streaming jobs that maintain the latest record and score for each passenger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import MANIFEST_SCHEMA, MANIFEST_HEADER
from foldwood.jobs.scoring import SCORE_COLUMNS, load_or_fit_survival_model
from foldwood.operators import pipelines
from foldwood.runtime import cached
from foldwood.sources.csv_lines import parse_csv_lines
from foldwood.sources.ingest import OK, get_accepted_rows, get_rejected_lines
from foldwood.sources.stored_table import StoredTable
from foldwood.sources.text_files import LINE_KEYS
from foldwood.streaming.runner import StreamJob, start

MISSING_ID = "missing_id"


def get_passenger_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the typed passenger table that ``upsert_manifests`` maintains in ``folder``."""
    schema = f"{MANIFEST_SCHEMA}, file_id bigint, line_no bigint"
    return StoredTable(
        spark,
        f"{folder}/passengers",
        schema,
        partial(_get_latest_records, order=LINE_KEYS),
    )


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of lines rejected by ``upsert_manifests``, excluding headers and blanks."""
    schema = "file_id bigint, line_no bigint, reason string, line_text string"
    return StoredTable(spark, f"{folder}/quarantine", schema)


def get_score_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the score table that ``score_feed`` maintains in ``folder``."""
    schema = """passenger_id bigint, message_id bigint, sent_at timestamp, status string,
        probability double, prediction int"""
    merge = partial(_get_latest_records, order=["sent_at", "message_id"])
    return StoredTable(spark, f"{folder}/scores", schema, merge)


def upsert_manifests(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert each passenger's latest valid manifest record, replacing the entire previous row."""
    passenger_table = get_passenger_table(lines.sparkSession, folder)
    quarantine_table = get_quarantine_table(lines.sparkSession, folder)
    is_missing_id = (F.col("status") == OK) & F.isnull("passenger_id")
    parsed = parse_csv_lines(
        lines.filter(~F.col("line_text").isin("", MANIFEST_HEADER)), MANIFEST_SCHEMA
    ).withColumn("status", F.when(is_missing_id, MISSING_ID).otherwise(F.col("status")))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            passenger_table.upsert(get_accepted_rows(batch_df), batch_id)
            quarantine_table.upsert(
                get_rejected_lines(batch_df).filter("line_no > 1"), batch_id
            )

    return StreamJob(start(parsed, write_batch, folder, interval), passenger_table)


def score_feed(
    passengers: DataFrame, feed: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert the scoring result of each passenger's latest message, even if it cannot be scored.

    The model is fitted on ``passengers`` on the first run only and is reloaded on restart.
    """
    model = load_or_fit_survival_model(passengers, f"{folder}/model")
    score_table = get_score_table(feed.sparkSession, folder)
    scored = pipelines.score(model, feed).select(
        "passenger_id", "message_id", "sent_at", *SCORE_COLUMNS
    )
    return StreamJob(start(scored, score_table.upsert, folder, interval), score_table)


def _get_latest_records(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest record for each passenger.

    Unlike a window function, ``max_by`` allows partial aggregation before the shuffle.
    """
    latest = F.max_by(F.struct(*rows.columns), F.struct(*order))
    return rows.groupBy("passenger_id").agg(latest.alias("last")).select("last.*")
