"""Train on the labelled rows of CSV files and predict labels for the unlabelled rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import select_binary_training_rows
from foldwood.functions.numbers import decimal_or_null
from foldwood.jobs.scoring import SCORE_COLUMNS
from foldwood.operators import pipelines
from foldwood.runtime import checkpoint, log, log_report
from foldwood.sources.csv_files import (
    infer_column_types,
    merge_column_types,
    select_fields_by_name,
)
from foldwood.sources.text_files import LINE_KEYS, LineSource, load_lines

# Default label and feature columns, for predicting survival from a passenger manifest.
LABEL = "Survived"
NUMBERS = ("Pclass", "Age", "SibSp", "Parch", "Fare")
CATEGORIES = ("Sex", "Embarked")


@dataclass(frozen=True)
class PredictionReport:
    """The input ``lines``, the fitted model and the saved ``predictions``."""

    lines: DataFrame
    model: PipelineModel
    predictions: DataFrame

    @property
    def columns(self) -> DataFrame:
        """Return every input column with its inferred type. Requires a full scan."""
        return merge_column_types(infer_column_types(self.lines))


def predict_unlabelled(
    spark: SparkSession,
    source: LineSource,
    output: str,
    label_col: str = LABEL,
    numeric_cols: Sequence[str] = NUMBERS,
    categorical_cols: Sequence[str] = CATEGORIES,
) -> PredictionReport:
    """Write a prediction for each data row with an empty ``label_col`` to a new table at ``output``.

    Columns are resolved by ``select_fields_by_name``, so headers may differ, and a file without the
    label column is treated as entirely unlabelled. A logistic regression is trained on the
    ``n_train`` rows with a 0/1 label, finite ``numeric_cols`` and non-empty ``categorical_cols``. A
    row's ``status`` indicates whether it was scored, is incomplete, or has a category not seen in
    training.
    """
    lines = load_lines(spark, source)
    # Headers can contain arbitrary names, so the model uses positional feature names.
    feature_cols = [
        f"feature{i}" for i in range(len(numeric_cols) + len(categorical_cols))
    ]
    target, *raw_values = (F.col("fields")[i] for i in range(len(feature_cols) + 1))
    values = [
        *map(decimal_or_null, raw_values[: len(numeric_cols)]),
        *raw_values[len(numeric_cols) :],
    ]
    parsed_df = checkpoint(
        select_fields_by_name(
            lines, [label_col, *numeric_cols, *categorical_cols]
        ).select(
            *LINE_KEYS,
            target.isNull().alias("is_unlabelled"),
            decimal_or_null(target).alias("target"),
            *(value.alias(name) for name, value in zip(feature_cols, values)),
        )
    )

    training_set = pipelines.TrainingSet(
        select_binary_training_rows(parsed_df, "target", feature_cols, []), feature_cols
    )
    model = training_set.fit(pipelines.logistic_regression())
    scores = pipelines.score(model, parsed_df.filter("is_unlabelled")).select(
        *LINE_KEYS,
        *SCORE_COLUMNS,
        F.lit(training_set.n_rows).cast("bigint").alias("n_train"),
    )
    scores.write.parquet(output)

    report = PredictionReport(
        lines, model, spark.read.schema(scores.schema).parquet(output)
    )
    if log.isEnabledFor(logging.INFO):
        log_report("Columns", report.columns)
    return report
