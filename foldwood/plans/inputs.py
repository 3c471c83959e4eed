"""Cleaned inputs shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwood.datasets import (
    PASSENGER_FEATURES,
    filter_valid_passengers,
    filter_valid_trials,
)
from foldwood.operators.encoding import FeatureEncoder, FeatureEncoderModel
from foldwood.operators.folds import Folds, contiguous_folds
from foldwood.sources.tables import read_table


def load_training_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the passengers that have a label of 0 or 1 and seven finite features."""
    return filter_valid_passengers(read_table(spark, input_dir, "passengers"))


def load_training_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the trials that have a label and all four features."""
    return filter_valid_trials(read_table(spark, input_dir, "balance_trials"))


def build_passenger_vectors(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, FeatureEncoderModel]:
    """Return each training passenger's ``label`` and ``features``, and the fitted encoder."""
    passengers = load_training_passengers(spark, input_dir)
    encoder = FeatureEncoder(inputCols=PASSENGER_FEATURES).fit(passengers)
    return (
        encoder.transform(passengers).select("passenger_id", "label", "features"),
        encoder,
    )


def build_passenger_folds(
    spark: SparkSession, input_dir: str, n_folds: int, train_only_chunks: int = 0
) -> Folds:
    """Split the training passengers into contiguous folds, ordered by id."""
    passengers = load_training_passengers(spark, input_dir)
    return contiguous_folds(passengers, ["passenger_id"], n_folds, train_only_chunks)


def build_trial_folds(
    spark: SparkSession, input_dir: str, n_folds: int, train_only_chunks: int = 0
) -> Folds:
    """Split the training trials into contiguous folds, ordered by id."""
    trials = load_training_trials(spark, input_dir)
    return contiguous_folds(trials, ["trial_id"], n_folds, train_only_chunks)
