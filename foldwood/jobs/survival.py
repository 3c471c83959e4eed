"""Holdout evaluation and feature ablation for survival models trained on raw passenger manifests.

Columns are resolved by name from each file's header, so their order does not matter.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import MANIFEST_HEADER, select_binary_training_rows
from foldwood.operators import ablation, holdout, profile
from foldwood.operators.prepare import SEED, TEST_FRACTION, with_test_flag
from foldwood.runtime import checkpoint, log, log_report
from foldwood.sources.csv_files import align_lines_to_columns, read_csv
from foldwood.sources.csv_lines import parse_csv_lines
from foldwood.sources.ingest import get_accepted_rows
from foldwood.sources.text_files import LINE_KEYS, LineSource, load_lines

# Fields that no model uses are read as strings, so their values never cause a row to be rejected.
_PASSENGER_SCHEMA = """PassengerId string, Survived int, Pclass double, Name string, Sex string, Age double,
    SibSp double, Parch double, Ticket string, Fare double, Cabin string, Embarked string"""
FEATURES = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked")


@dataclass(frozen=True)
class HoldoutReport:
    """The input ``lines``, the fitted model and its results on the test set."""

    lines: DataFrame
    model: PipelineModel
    scored_sample: DataFrame
    confusion: DataFrame

    @cached_property
    def columns(self) -> DataFrame:
        """Return the input columns with inferred types and an example row. Requires a full scan."""
        records = get_accepted_rows(
            read_csv(self.lines.sparkSession, self.lines, strict=False).lines
        )
        return profile.describe_first_row(
            profile.preview(records, LINE_KEYS, 1).select("record.*")
        )


def run_holdout(
    spark: SparkSession,
    source: LineSource,
    classifier: Estimator,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> HoldoutReport:
    """Fit and evaluate ``classifier`` on a train/test split of the valid rows."""
    lines = load_lines(spark, source)
    split_df = checkpoint(
        with_test_flag(_parse_valid_rows(lines), LINE_KEYS, test_fraction, seed)
    )
    model, scored_df = holdout.fit_and_score(split_df, FEATURES, classifier)
    test_df = scored_df.filter("is_test").drop("is_test", "status")
    scored_sample = profile.preview(
        test_df.filter(F.isnotnull("prediction")), LINE_KEYS
    )
    confusion = holdout.confusion_report(test_df).withColumn(
        "n_usable", profile.row_count(split_df)
    )

    report = HoldoutReport(lines, model, scored_sample, confusion)
    if log.isEnabledFor(logging.INFO):
        log_report("Columns and an example row", report.columns)
        log_report("Scored test rows", scored_sample)
    return report


def run_ablation(
    spark: SparkSession,
    source: LineSource,
    classifier: Estimator | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Measure each numeric feature's contribution to ``classifier`` (default: the binned tree)."""
    lines = load_lines(spark, source)
    split_df = checkpoint(
        with_test_flag(_parse_valid_rows(lines), LINE_KEYS, test_fraction, seed)
    )
    if log.isEnabledFor(logging.INFO):
        cleaned_df = profile.downcast_doubles(split_df.select("label", *FEATURES))
        raw_df = read_csv(spark, lines, strict=False).rows
        for stage, df in (("before", raw_df), ("after", cleaned_df)):
            log.info("Columns %s cleaning\n%s", stage, df.schema.treeString())

    numeric_cols = profile.get_numeric_columns(split_df.select(*FEATURES))
    if classifier is None:
        report = ablation.ablate_binned_tree(split_df, FEATURES, numeric_cols)
    else:
        report = ablation.ablate_classifier(
            split_df, FEATURES, numeric_cols, classifier
        )
    return report.withColumnRenamed("n_rows", "n_usable")


def _parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Parse lines into complete, labelled rows. Headers fail numeric parsing and are dropped."""
    aligned_df, line_text = align_lines_to_columns(
        lines, MANIFEST_HEADER.split(","), ["Survived", *FEATURES]
    )
    parsed_df = get_accepted_rows(
        parse_csv_lines(aligned_df, _PASSENGER_SCHEMA, line_text)
    )
    return select_binary_training_rows(parsed_df, "Survived", FEATURES, LINE_KEYS)
