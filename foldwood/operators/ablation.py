"""Ablation of numeric features on a single train/test split defined by ``is_test``.

Each feature is replaced by its mean over all rows and the model is retrained. The report has one
row per ablated feature, with the change in class-0 recall on the same test set. The input must have
no missing values and labels 0 and 1, and is read several times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.operators import metrics, pipelines
from foldwood.operators.encoding import FeatureEncoder
from foldwood.operators.prepare import BASELINE
from foldwood.operators.trees.binning import (
    BINS,
    MAX_DEPTH,
    collect_cut_points,
    bucketize_features,
)
from foldwood.operators.trees.validation import compute_ablation_counts
from foldwood.runtime import create_local_dataframe, map_concurrently


def ablate_classifier(
    split_df: DataFrame,
    features: Sequence[str],
    ablated_features: Sequence[str],
    classifier: Estimator,
) -> DataFrame:
    """Return the ablation report for an MLlib classifier, fitting it once per variant."""
    training_set = pipelines.TrainingSet(split_df.filter("NOT is_test"), features)
    summary = _SplitSummary.of(split_df, ablated_features)

    def fit_and_evaluate(variant: str) -> DataFrame:
        replacements = (
            {} if variant == BASELINE else {variant: F.lit(summary.means[variant])}
        )
        model = training_set.fit(classifier.copy(), replacements)
        predictions = pipelines.score(
            model, split_df.filter("is_test").withColumns(replacements)
        )
        return metrics.compute_confusion_counts(predictions).withColumn(
            "variant", F.lit(variant)
        )

    confusion_counts = map_concurrently(
        split_df.sparkSession, fit_and_evaluate, [BASELINE, *ablated_features]
    )
    return _build_report(summary, reduce(DataFrame.unionByName, confusion_counts))


def ablate_binned_tree(
    split_df: DataFrame,
    features: Sequence[str],
    ablated_features: Sequence[str],
    max_depth: int = MAX_DEPTH,
    n_bins: int = BINS,
) -> DataFrame:
    """Return the ablation report for a binned Gini tree, counting rows once instead of refitting.

    A binned tree is an exact tree over the bin indices, and exact trees can be trained together. An
    equality test on a category index is equivalent to splitting on that one-hot indicator.
    """
    summary = _SplitSummary.of(split_df, ablated_features)
    train_df = split_df.filter("NOT is_test")
    if summary.n_test == summary.n_rows:
        raise EmptyTrainingSetError()
    encoder = FeatureEncoder(inputCols=list(features), dropLast=False).fit(train_df)
    numeric_cols, (positions, _) = list(encoder.number_positions), encoder.sparse_row()
    category_indices = {
        name: positions[i]
        for i, name in enumerate(features)
        if name not in numeric_cols
    }
    indexed_df = (
        encoder.indexed(split_df)
        .withColumns(category_indices)
        .dropna(subset=list(features))
    )
    binned_df = bucketize_features(
        indexed_df, numeric_cols, collect_cut_points(train_df, numeric_cols, n_bins)
    )
    # Treat the split as a single fold that tests on chunk 0 and trains on chunk 1.
    chunked_df = binned_df.withColumn("chunk", F.expr("IF(is_test, 0, 1)"))
    counts = compute_ablation_counts(
        chunked_df, 1, features, ablated_features, list(category_indices), max_depth
    )
    return _build_report(summary, counts)


class _SplitSummary(NamedTuple):
    n_rows: int
    n_test: int
    means: dict[str, float]

    @classmethod
    def of(cls, split_df: DataFrame, ablated_features: Sequence[str]) -> _SplitSummary:
        stats_df = split_df.agg(
            F.count("*"), F.count_if("is_test"), *map(F.avg, ablated_features)
        )
        n_rows, n_test, *means = stats_df.first()
        return cls(n_rows, n_test, dict(zip(ablated_features, means)))


def _build_report(summary: _SplitSummary, confusion_counts: DataFrame) -> DataFrame:
    metrics_df = confusion_counts.groupBy("variant").agg(
        metrics.recall_expr(0), metrics.accuracy_expr()
    )
    variant_metrics = dict.fromkeys([BASELINE, *summary.means], (None, None))
    variant_metrics |= {variant: values for variant, *values in metrics_df.collect()}
    common_fields = summary.n_rows, summary.n_test, variant_metrics[BASELINE][0]
    report = create_local_dataframe(
        confusion_counts.sparkSession,
        [
            (name, mean, *common_fields, *variant_metrics[name])
            for name, mean in summary.means.items()
        ],
        """feature string, mean_value double, n_rows bigint, n_test bigint, base_recall double,
           ablated_recall double, ablated_accuracy double""",
    )
    return metrics.with_recall_change(report, "ablated_recall", "base_recall")
