"""ROC metrics for a binary classifier at every decision threshold.

Rows are first aggregated by distinct probability, so a heavily skewed probability reduces to one
row. Cumulative sums are then computed per key range, which avoids a single-task global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.operators.joins import lookup_join
from foldwood.operators.ordering import KeyRanges, with_running_totals
from foldwood.runtime import checkpoint


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for predicting label 1 at or above each distinct ``probability``.

    ``recall_1`` and ``recall_0`` are the recall of labels 1 and 0, and ``accuracy`` covers both.
    ``auc``, constant across rows, is the fraction of positive-negative pairs that are ranked
    correctly, with ties counting as half. A metric with a zero denominator is null, and rows with
    a null probability are excluded.
    """
    counts = checkpoint(
        scored_df.filter(F.isnotnull("probability"))
        .groupBy("probability")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )
    ranges = KeyRanges.over(counts, ["probability"])
    points = checkpoint(with_running_totals(counts, ["ones", "zeros"], [], ranges))

    concordance = F.expr("try_divide(zeros_before + zeros / 2, zeros_total)")
    (auc,) = points.agg(
        F.try_divide(F.sum(F.col("ones") * concordance), F.sum("ones"))
    ).first()
    tp = F.col("ones_total") - F.col("ones_before")
    n_correct = tp + F.col("zeros_before")
    n_scored = F.col("ones_total") + F.col("zeros_total")
    return points.select(
        "probability",
        F.try_divide(tp, "ones_total").alias("recall_1"),
        F.try_divide("zeros_before", "zeros_total").alias("recall_0"),
        F.try_divide(n_correct, n_scored).alias("accuracy"),
        F.lit(auc).cast("double").alias("auc"),
    )


def roc_point_per_row(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``keys``, ``label`` and ``roc_curve`` point (null for unscored rows)."""
    scores = checkpoint(scored_df.select(*keys, "label", "probability"))
    return lookup_join(scores, roc_curve(scores), ["probability"], "left")
