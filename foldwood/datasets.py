"""Feature definitions, schemas and row validation for the datasets used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.operators.prepare import drop_incomplete, select_labelled
from foldwood.sources.ingest import get_accepted_rows, clear_valid_line_text
from foldwood.sources.labelled_lines import parse_labelled_lines
from foldwood.sources.libsvm_lines import parse_libsvm_lines

# Ship passengers, labelled by whether they survived. Features are listed in vector order.
PASSENGER_FEATURES = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
PASSENGER_NUMBERS = ("pclass", "age", "sibsp", "parch", "fare")
PASSENGER_CATEGORIES = ("sex", "embarked")
PASSENGER_IDS = ("passenger_id", "route_id")

# CSV header and target schema of a passenger manifest.
MANIFEST_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
MANIFEST_SCHEMA = """passenger_id bigint, survived int, pclass int, full_name string, sex string,
    age double, sibsp int, parch int, ticket string, fare double, cabin string, embarked string"""

# Balance-scale trials, labelled by whether the scale tips left, stays balanced or tips right.
TRIAL_FEATURES = ("left_weight", "left_distance", "right_weight", "right_distance")
TRIAL_LABELS = ("L", "B", "R")


def select_binary_training_rows(
    df: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Select the label and features from rows with a 0/1 target and finite features."""
    labelled_df = select_labelled(
        df, target_col, feature_cols, passthrough_cols
    ).filter("label IN (0, 1)")
    return drop_incomplete(labelled_df, feature_cols, finite=True)


def filter_valid_passengers(passengers: DataFrame) -> DataFrame:
    """Return the passenger rows that are valid for training."""
    return select_binary_training_rows(
        passengers, "survived", PASSENGER_FEATURES, PASSENGER_IDS
    )


def filter_valid_trials(trials: DataFrame) -> DataFrame:
    """Return the trials that have a label and all four features."""
    return drop_incomplete(trials, ["label", *TRIAL_FEATURES])


def parse_trial_lines(lines: DataFrame) -> DataFrame:
    """Parse raw trial lines into a status and typed fields."""
    return clear_valid_line_text(
        parse_labelled_lines(lines, TRIAL_LABELS, TRIAL_FEATURES)
    )


def parse_sample_lines(lines: DataFrame) -> DataFrame:
    """Parse raw LIBSVM lines into a status, a label and sparse feature entries."""
    return clear_valid_line_text(parse_libsvm_lines(lines))


def parse_binary_samples(lines: DataFrame) -> DataFrame:
    """Parse raw LIBSVM lines and return the valid samples labelled 0 or 1."""
    return filter_binary_samples(parse_sample_lines(lines))


def filter_binary_samples(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed LIBSVM lines to the valid samples labelled 0 or 1."""
    samples = get_accepted_rows(parsed_df).filter("label = 0 OR label = 1")
    return samples.withColumn("label", F.col("label").cast("int"))


def filter_labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the log rows that have both a prediction and a label, without deduplicating."""
    return drop_incomplete(prediction_log, ["label", "prediction"])
