"""Streaming jobs that monitor each rig's stored tree and the best root split as trials arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import TRIAL_FEATURES, filter_valid_trials
from foldwood.functions.expressions import utc_date
from foldwood.operators.trees import splits
from foldwood.operators.trees.leaves import build_majority_router
from foldwood.runtime import checkpoint
from foldwood.sources.stored_table import StoredTable
from foldwood.streaming.runner import StreamJob, start

# SQL predicate that a trial must satisfy to be included in each daily count.
_COUNT_CONDITIONS = {
    "n_trials": "TRUE",
    "n_predicted": "prediction IS NOT NULL",
    "n_tested": "prediction IS NOT NULL AND label IS NOT NULL",
    "n_correct": "prediction = label",
}


def daily_hits(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``monitor_trees`` maintains in ``folder``."""

    def merge(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("rig_id", "trial_date").agg(
            *(F.sum(c).alias(c) for c in _COUNT_CONDITIONS)
        )

    schema = ", ".join(
        ["rig_id bigint, trial_date date", *(f"{c} bigint" for c in _COUNT_CONDITIONS)]
    )
    return StoredTable(spark, f"{folder}/daily_hits", schema, merge)


def root_gains(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``track_split_gains`` maintains in ``folder``."""
    schema = """feature string, threshold int, n_true bigint, n_false bigint, gain double,
        is_best boolean"""
    return StoredTable(spark, f"{folder}/root_gains", schema)


def monitor_trees(
    trees: DataFrame, trials: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Classify each trial with its rig's tree and upsert prediction counts per rig and UTC day."""
    table = daily_hits(trials.sparkSession, folder)
    router = build_majority_router(trees, TRIAL_FEATURES, ["rig_id"])
    router.pin()
    flag_exprs = [
        f"IF({condition}, 1L, 0L) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            router.route(batch_df).selectExpr("rig_id", "trial_date", *flag_exprs),
            batch_id,
        )

    dated_trials_df = trials.select(
        "trial_id",
        "rig_id",
        utc_date("measured_at").alias("trial_date"),
        "label",
        *TRIAL_FEATURES,
    )
    return StreamJob(start(dated_trials_df, upsert_batch, folder, interval), table)


def track_split_gains(
    trials: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Track each candidate root split's gain. State holds one count per feature value and label."""
    table = root_gains(trials.sparkSession, folder)

    def overwrite_gains(counts_df: DataFrame, batch_id: int) -> None:
        table.replace(_rank_split_gains(counts_df), batch_id)

    unpivoted_df = splits.unpivot_features(
        filter_valid_trials(trials), TRIAL_FEATURES, ["label"]
    )
    counts_df = unpivoted_df.groupBy(*splits.CANDIDATE, "label").count()
    return StreamJob(
        start(counts_df, overwrite_gains, folder, interval, output_mode="complete"),
        table,
    )


def _rank_split_gains(counts_df: DataFrame) -> DataFrame:
    candidates_df = splits.compute_split_gains(counts_df, weight=F.col("count"))
    gains_df = checkpoint(candidates_df.filter("n_false > 0"))
    best_sort_key = gains_df.agg(F.max(splits.split_sort_key())).scalar()
    return gains_df.select(
        splits.feature_name_expr(TRIAL_FEATURES),
        "threshold",
        "n_true",
        "n_false",
        "gain",
        (splits.split_sort_key() == best_sort_key).alias("is_best"),
    )
