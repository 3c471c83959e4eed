"""Holdout evaluation on complete rows with labels 0 and 1, split by ``is_test``.

Encoders and classifiers are fitted on the training set only. Test rows with a category that was not
seen in training are not scored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import all_of
from foldwood.operators import metrics, pipelines
from foldwood.runtime import map_concurrently


def fit_and_score(
    split_df: DataFrame, features: Sequence[str], classifier: Estimator
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training set and return the model with the scored training and test rows."""
    model = pipelines.fit_pipeline(split_df.filter("NOT is_test"), features, classifier)
    return model, pipelines.score(model, split_df)


def confusion_report(scored_test_df: DataFrame) -> DataFrame:
    """Return the confusion matrix with ``n_test``, ``n_unseen``, ``accuracy`` and ``recall_0``."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            metrics.count_where(
                F.expr(f"label = {label} AND prediction = {prediction}")
            ).alias("n"),
        )
        for label, prediction in product((0, 1), repeat=2)
    ]
    summary = {
        "n_test": metrics.count_where(F.lit(True)),
        "n_unseen": metrics.count_where(F.isnull("prediction")),
        "accuracy": metrics.accuracy_expr(),
        "recall_0": metrics.recall_expr(0),
    }
    return (
        metrics.compute_confusion_counts(scored_test_df)
        .agg(
            F.array(*cells).alias("cells"),
            *(summary[name].alias(name) for name in summary),
        )
        .select(F.inline("cells"), *summary)
    )


def compare_classifiers(
    split_df: DataFrame, features: Sequence[str], classifiers: Mapping[str, Estimator]
) -> DataFrame:
    """Evaluate all classifiers on the same test set in one pass, returning one row per ``model``.

    ``n_only_correct`` counts the rows that this model got right and all others misclassified.
    """
    training_set = pipelines.TrainingSet(split_df.filter("NOT is_test"), features)
    models = map_concurrently(
        split_df.sparkSession, training_set.fit, classifiers.values()
    )

    test_df = split_df.filter("is_test")
    correct_cols = [f"_hit{i}" for i in range(len(models))]
    for model, correct_col in zip(models, correct_cols):
        is_correct = F.expr("label = prediction").alias(correct_col)
        test_df = pipelines.score(model, test_df).select(*test_df.columns, is_correct)
    results = [
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("n_test"),
            F.count(correct_col).alias("n_scored"),
            F.count_if(correct_col).alias("n_correct"),
            F.count_if(
                all_of(F.col(c) == (c == correct_col) for c in correct_cols)
            ).alias("n_only_correct"),
        )
        for name, correct_col in zip(classifiers, correct_cols)
    ]
    return (
        test_df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("accuracy", F.try_divide("n_correct", "n_scored"))
        .withColumn(
            "half_width", metrics.half_width(F.col("accuracy"), F.col("n_scored"))
        )
    )
