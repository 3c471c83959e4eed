"""Test that streaming jobs match batch results across micro-batches, restarts and crashes."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foldwood.datasets import MANIFEST_HEADER
from foldwood.plans import streams_sql
from foldwood.plans.raw_files_sql import PARSED_MANIFESTS
from foldwood.runtime import create_local_dataframe
from foldwood.sources.folders import Folder
from foldwood.sources.stored_table import StoredTable
from foldwood.sources.tables import stream_table
from foldwood.streaming import passengers, predictions, trials
from tests.support import assert_same_rows


class FileStreamSimulator:
    """Simulate a file stream by randomly splitting a table's rows evenly across three files."""

    def __init__(self, tables, name: str, folder: Path):
        self._tables = tables
        self._name = name
        self._folder = folder
        source_table = pq.read_table(f"{tables.folder}/{name}.parquet")
        index_chunks = np.array_split(
            np.random.default_rng(0).permutation(source_table.num_rows), 3
        )
        self._pending = [source_table.take(indices) for indices in index_chunks]
        (folder / f"{name}.parquet").mkdir()

    def deliver(self, n_files: int):
        """Write ``n_files`` more files and return a stream over all files written so far."""
        for _ in range(n_files):
            path = (
                self._folder
                / f"{self._name}.parquet"
                / f"part-{len(self._pending)}.parquet"
            )
            pq.write_table(self._pending.pop(), path)
        return stream_table(
            self._tables.spark, str(self._folder), self._name, files_per_batch=1
        )


def run_with_restart_and_crash(start_job, source: FileStreamSimulator, monkeypatch):
    """Run a job through a restart and a crash, and return its final result.

    The crash occurs after a batch is written but before Spark commits it, so it is replayed.
    """
    start_job(source.deliver(1)).result()
    mark_complete = Folder.mark_complete

    def crash_after_write(folder, name):
        mark_complete(folder, name)
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Folder, "mark_complete", crash_after_write)
        start_job(source.deliver(2)).result()
    return start_job(source.deliver(0)).result()


@pytest.mark.parametrize(
    ("job", "whole", "followed", "statement"),
    [
        (predictions.count_confusions, [], "prediction_log", "STREAM_CONFUSION_COUNTS"),
        (
            predictions.track_daily_accuracy,
            [],
            "prediction_log",
            "STREAM_DAILY_ACCURACY",
        ),
        (
            trials.monitor_trees,
            ["rig_trees"],
            "balance_trials",
            "STREAM_TREE_MONITORING",
        ),
        (trials.track_split_gains, [], "balance_trials", "STREAM_SPLIT_GAINS"),
    ],
)
def test_counts_recover_after_restart_and_crash(
    odd, tmp_path, monkeypatch, job, whole, followed, statement
):
    def start_job(stream_df):
        return job(*map(odd.table, whole), stream_df, str(tmp_path / "job"))

    result = run_with_restart_and_crash(
        start_job, FileStreamSimulator(odd, followed, tmp_path), monkeypatch
    )
    assert_same_rows(result, odd.sql(getattr(streams_sql, statement)))


def test_manifests_and_quarantine_recover_after_restart_and_crash(
    odd, tmp_path, monkeypatch, tiny_limits
):
    folder = str(tmp_path / "job")
    source = FileStreamSimulator(odd, "manifest_lines", tmp_path)
    result = run_with_restart_and_crash(
        lambda lines_df: passengers.upsert_manifests(lines_df, folder),
        source,
        monkeypatch,
    )
    assert_same_rows(result, odd.sql(streams_sql.STREAM_MANIFEST_UPSERT))
    rejected_sql = f"""
        SELECT file_id, line_no, replace(status, 'ok', 'missing_id'), line_text
        FROM {PARSED_MANIFESTS} JOIN manifest_lines USING (file_id, line_no)
        WHERE passenger_id IS NULL AND line_no > 1 AND line_text NOT IN ('', '{MANIFEST_HEADER}')"""
    assert_same_rows(
        passengers.get_quarantine_table(odd.spark, folder).read(), odd.sql(rejected_sql)
    )


def test_resumed_scoring_reuses_original_model(odd, tmp_path, monkeypatch):
    passengers_df = odd.table("passengers")
    source = FileStreamSimulator(odd, "passenger_feed", tmp_path)
    training_sets = iter(
        [
            passengers_df,
            passengers_df.filter("pclass = 1"),
            passengers_df.filter("FALSE"),
        ]
    )
    result = run_with_restart_and_crash(
        lambda feed_df: passengers.score_feed(
            next(training_sets), feed_df, str(tmp_path / "job")
        ),
        source,
        monkeypatch,
    )
    assert_same_rows(result, odd.query("stream_passenger_scoring"))


def test_job_with_trigger_interval_processes_new_files(odd, tmp_path, tiny_limits):
    source = FileStreamSimulator(odd, "prediction_log", tmp_path)
    job = predictions.track_daily_accuracy(
        source.deliver(1), str(tmp_path / "job"), "0 seconds"
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive and job.table.read().count() > 0
    finally:
        job.query.stop()
    assert (
        odd.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    resumed_job = predictions.track_daily_accuracy(
        source.deliver(2), str(tmp_path / "job")
    )
    assert_same_rows(resumed_job.result(), odd.sql(streams_sql.STREAM_DAILY_ACCURACY))


def test_stored_table_uses_latest_completed_write_per_batch(
    spark, tmp_path, tiny_limits
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = StoredTable(spark, str(tmp_path), schema, sum_by_key)
    assert (table.read().count(), table.next_batch()) == (0, 0)

    for batch_id, n in [(0, 1), (1, 999), (1, 10), (2, 100), (3, 1_000)]:
        table.upsert(create_local_dataframe(spark, [("a", n)], schema), batch_id)
    (tmp_path / "shelf-000000002/batch-000000000004-000000-000000000004").mkdir(
        parents=True
    )
    assert_same_rows(table.read(), [("a", 1_111)])
    assert_same_rows(table.read(before=2), [("a", 11)])
    assert table.next_batch() == 4

    table.upsert(create_local_dataframe(spark, [("a", 10_000)], schema), 4)
    assert_same_rows(table.read(), [("a", 11_111)])
    assert [
        int(Path(path).name.split("-")[1]) for path in table.superseded_paths()
    ] == [2, 1, 1, 0]
    with pytest.raises(ValueError, match="cannot write batch 0"):
        table.upsert(create_local_dataframe(spark, [("a", 1)], schema), 0)


@pytest.mark.parametrize("merge", [None, lambda df: df.distinct()])
def test_compaction_does_not_rewrite_large_old_part(
    spark, tmp_path, monkeypatch, merge
):
    monkeypatch.setattr("foldwood.sources.stored_table.PARTS_BEFORE_COMPACTING", 4)
    table = StoredTable(spark, str(tmp_path), "id bigint", merge)
    table.upsert(spark.range(100, 50_000), 0)
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 13):
        table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    final_files = set(table.read().inputFiles())
    assert (
        initial_files < final_files
        and len({Path(name).parent for name in final_files}) <= 5
    )
    assert table.read().count() == 49_912
