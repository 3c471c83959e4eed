"""Classification metrics.

Predictions are aggregated once into confusion counts ``(label, prediction, n)``. Every metric is
derived from those, so its cost scales with the number of groups and classes rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.96

STANDARD = "standard"
BY_CORRECTNESS = "by_correctness"
COUNTINGS = (STANDARD, BY_CORRECTNESS)

# One-vs-rest confusion formulas per counting method. Both treat rows of the target class alike.
# Other rows are false positives when predicted as that class (STANDARD), or whenever they are
# predicted correctly (BY_CORRECTNESS, which also adds 1 to every count).
_CONFUSION_FORMULAS = {
    STANDARD: {
        "tp": "hits",
        "tn": "other_rows - (predicted - hits)",
        "fp": "predicted - hits",
        "fn": "support - hits",
    },
    BY_CORRECTNESS: {
        "tp": "1 + hits",
        "tn": "1 + other_rows - other_hits",
        "fp": "1 + other_hits",
        "fn": "1 + support - hits",
    },
}

# One-vs-rest metrics; each is null when its denominator is 0.
METRIC_FORMULAS = {
    "accuracy": "try_divide(tp + tn, tp + tn + fp + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "specificity": "try_divide(tn, tn + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def compute_confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` per observed ``(label, prediction)``, including null predictions."""
    return df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def count_where(condition: Column) -> Column:
    """Return an aggregate that sums the confusion counts matching ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def count_scored() -> Column:
    """Return an aggregate that sums the confusion counts with a non-null prediction."""
    return count_where(F.isnotnull("prediction"))


def count_correct() -> Column:
    """Return an aggregate that sums the confusion counts with a correct prediction."""
    return count_where(F.expr("label = prediction"))


def accuracy_expr() -> Column:
    """Return an aggregate over confusion counts for accuracy on scored rows."""
    return F.try_divide(count_correct(), count_scored())


def recall_expr(class_label: str | int) -> Column:
    """Return an aggregate over confusion counts for one class's recall on scored rows."""
    return F.try_divide(*_hits_and_support(class_label))


def half_width(proportion: Column, n: Column | int, z: float = Z_95) -> Column:
    """Return the normal-approximation (Wald) interval half-width for a proportion of ``n`` rows."""
    return z * F.sqrt(proportion * (1 - proportion) / n)


def accuracy_interval(
    counts_df: DataFrame, by: Sequence[str] = (), z: float = Z_95
) -> DataFrame:
    """Return each group's accuracy and confidence interval. Bounds are not clipped to [0, 1]."""
    totals_df = counts_df.groupBy(*by).agg(
        count_scored().alias("n"),
        count_correct().alias("n_correct"),
        accuracy_expr().alias("accuracy"),
    )
    return totals_df.withColumn(
        "half_width", half_width(F.col("accuracy"), F.col("n"), z)
    ).selectExpr(
        "*",
        "accuracy - half_width AS lower_bound",
        "accuracy + half_width AS upper_bound",
    )


def class_recall(
    counts_df: DataFrame, class_label: str | int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``support``, ``n_hit`` and ``recall`` for ``class_label``."""
    tp, support = _hits_and_support(class_label)
    return counts_df.groupBy(*by).agg(
        support.alias("support"),
        tp.alias("n_hit"),
        F.try_divide(tp, support).alias("recall"),
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's zero-filled confusion matrix over all its true and predicted classes."""
    stacked_df = _repartition_scored_counts(counts_df, by).selectExpr(
        *by,
        "stack(2, label, prediction, n, prediction, label, 0L) AS (label, prediction, n)",
    )
    matrix_rows_df = (
        stacked_df.groupBy(*by, "label")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(prediction, n)) FILTER (WHERE n > 0))"
            )
        )
        .toDF(*by, "label", "_counts")
        .withColumn("_classes", F.collect_list("label").over(Window.partitionBy(*by)))
    )
    return matrix_rows_df.withColumn("prediction", F.explode("_classes")).selectExpr(
        *by,
        "label",
        "prediction",
        "coalesce(try_element_at(_counts, prediction), 0) AS n",
    )


def one_vs_rest_counts(
    counts_df: DataFrame, by: Sequence[str] = (), countings: Sequence[str] = (STANDARD,)
) -> DataFrame:
    """Return ``support``, ``tp``, ``tn``, ``fp``, ``fn`` per group, counting method and class."""
    stacked_df = _repartition_scored_counts(counts_df, by).selectExpr(
        *by,
        """stack(2, label, n, 0L, IF(label = prediction, n, 0L), prediction, 0L, n, 0L)
           AS (class_label, support, predicted, hits)""",
    )
    group_window = Window.partitionBy(*by)
    per_class_df = (
        stacked_df.groupBy(*by, "class_label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "predicted", "hits")))
        .withColumns(
            {
                "other_rows": F.sum("support").over(group_window) - F.col("support"),
                "other_hits": F.sum("hits").over(group_window) - F.col("hits"),
            }
        )
    )
    method_structs = [
        F.struct(
            F.lit(method).alias("counting"),
            "class_label",
            "support",
            *(
                F.expr(f"{formula} AS {name}")
                for name, formula in _CONFUSION_FORMULAS[method].items()
            ),
        )
        for method in countings
    ]
    return per_class_df.select(*by, F.inline(F.array(*method_structs)))


def compute_class_metrics(
    counts_df: DataFrame, by: Sequence[str] = (), countings: Sequence[str] = (STANDARD,)
) -> DataFrame:
    """Compute the one-vs-rest metrics per group, counting method and class."""
    metric_exprs = [f"{formula} AS {name}" for name, formula in METRIC_FORMULAS.items()]
    return one_vs_rest_counts(counts_df, by, countings).selectExpr(
        *by, "counting", "class_label", "support", *metric_exprs
    )


def compute_weighted_metrics(
    counts_df: DataFrame, by: Sequence[str] = (), countings: Sequence[str] = (STANDARD,)
) -> DataFrame:
    """Compute support-weighted averages of the per-class metrics, treating undefined ones as 0."""
    mean_exprs = [
        f"sum(support * coalesce({name}, 0)) / sum(support) AS {name}"
        for name in METRIC_FORMULAS
    ]
    return (
        compute_class_metrics(counts_df, by, countings)
        .groupBy(*by, "counting")
        .agg(F.sum("support").alias("n"), *map(F.expr, mean_exprs))
    )


def average_fold_metrics(
    fold_metrics_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_folds`` and the unweighted mean of each metric across a group's folds."""
    return fold_metrics_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_folds"),
        *(F.avg(name).alias(name) for name in METRIC_FORMULAS),
    )


def with_recall_change(df: DataFrame, ablated_col: str, baseline_col: str) -> DataFrame:
    """Add an ablation's signed ``recall_change`` and its absolute value as ``importance``."""
    change = F.col(ablated_col) - F.col(baseline_col)
    return df.withColumns({"recall_change": change, "importance": F.abs(change)})


def _hits_and_support(class_label: str | int) -> tuple[Column, Column]:
    is_target_class = F.col("label") == class_label
    return (
        count_where(is_target_class & F.expr("label = prediction")),
        count_where(is_target_class & F.isnotnull("prediction")),
    )


def _repartition_scored_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop null labels and predictions, then repartition by group once to avoid later shuffles."""
    scored_df = counts_df.filter("label IS NOT NULL AND prediction IS NOT NULL")
    return scored_df.repartition(*by) if by else scored_df
