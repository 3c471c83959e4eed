"""Queries that profile the typed tables and prepare them for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import (
    PASSENGER_CATEGORIES,
    PASSENGER_FEATURES,
    PASSENGER_IDS,
    PASSENGER_NUMBERS,
)
from foldwood.functions.vectors import stored_entries
from foldwood.jobs.balance import FOLDS, TRAIN_ONLY_CHUNKS
from foldwood.operators import correlation, encoding, folds, prepare, profile
from foldwood.operators.joins import lookup_join
from foldwood.plans.inputs import (
    build_passenger_vectors,
    load_training_passengers,
    load_training_trials,
    build_trial_folds,
)
from foldwood.sources.tables import read_table, table_path


def passenger_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 passenger rows ordered by id."""
    return profile.preview(read_table(spark, sf_dir, "passengers"), ["passenger_id"])


def passenger_example_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each stored passenger column with its type and its value in the first row."""
    raw_passengers = spark.read.parquet(table_path(sf_dir, "passengers"))
    return profile.describe_first_row(raw_passengers, ["passenger_id"])


def numeric_column_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of the finite values in each numeric passenger column, excluding ids."""
    passengers = read_table(spark, sf_dir, "passengers")
    return profile.compute_column_means(
        passengers, profile.get_numeric_columns(passengers, PASSENGER_IDS)
    )


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count labelled trials by rig and class, with per-rig, per-class and overall totals."""
    counts = profile.class_counts(
        read_table(spark, sf_dir, "balance_trials"), ["rig_id"]
    )
    return counts.withColumnRenamed("n_group", "n_rig")


def gini_impurity_by_rig(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gini impurity of each rig's labelled trials."""
    return profile.gini_impurity(
        read_table(spark, sf_dir, "balance_trials"), ["rig_id"]
    )


def passenger_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric passenger columns on pairwise-complete rows."""
    passengers = read_table(spark, sf_dir, "passengers")
    columns = profile.get_numeric_columns(passengers, PASSENGER_IDS)
    return correlation.correlation_matrix(passengers, columns)


def correlation_by_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate numeric passenger columns within each route, for comparison across routes."""
    passengers = read_table(spark, sf_dir, "passengers")
    columns = profile.get_numeric_columns(passengers, PASSENGER_IDS)
    return correlation.pairwise_correlations(passengers, columns, ["route_id"])


def labelled_complete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select passenger labels and features, dropping rows where any of them is null or NaN."""
    passengers = read_table(spark, sf_dir, "passengers")
    labelled = prepare.select_labelled(
        passengers, "survived", PASSENGER_FEATURES, ["passenger_id"]
    )
    return prepare.drop_incomplete(labelled, labelled.columns)


def mean_replaced_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five copies of the valid passengers, each with one numeric feature set to its mean."""
    passengers = load_training_passengers(spark, sf_dir).drop("route_id")
    return prepare.build_mean_replaced_variants(passengers, PASSENGER_NUMBERS)


def threshold_partition(
    spark: SparkSession,
    sf_dir: str,
    feature: str = "left_distance",
    threshold: float = 3,
) -> DataFrame:
    """Tag trials by the ``feature >= threshold`` split; see ``prepare.partition_by_threshold``."""
    trials = read_table(spark, sf_dir, "balance_trials").select(
        "trial_id", "label", feature
    )
    return prepare.with_split_side(trials, feature, threshold)


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the values of each categorical passenger feature by descending frequency."""
    return encoding.category_index(
        load_training_passengers(spark, sf_dir), PASSENGER_CATEGORIES
    )


def one_hot_new_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the categorical features of each new message, flagging missing and unseen values."""
    index = category_index(spark, sf_dir)
    feed = read_table(spark, sf_dir, "passenger_feed")
    messages = feed.select("message_id", *PASSENGER_CATEGORIES).distinct()
    return encoding.apply_category_index(
        messages, index, PASSENGER_CATEGORIES, ["message_id"]
    )


def assembled_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-zero entries of each valid passenger's feature vector, with term names."""
    vectors, encoder = build_passenger_vectors(spark, sf_dir)
    entries = vectors.select(
        "passenger_id", "label", F.inline(stored_entries(F.col("features")))
    )
    return lookup_join(
        entries.filter("value <> 0"), encoder.term_table(spark), ["position"]
    ).select(
        "passenger_id",
        "position",
        "term",
        "value",
        "label",
        F.lit(encoder.width).alias("width"),
    )


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid passengers 70/30 into train and test, reproducibly across runs and clusters."""
    passengers = load_training_passengers(spark, sf_dir).select("passenger_id", "label")
    return prepare.with_test_flag(passengers, ["passenger_id"])


def contiguous_fold_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the valid trials in id order and assign each to one of 101 contiguous chunks."""
    trial_ids = load_training_trials(spark, sf_dir).select("trial_id")
    return folds.numbered_chunks(trial_ids, ["trial_id"], FOLDS + TRAIN_ONLY_CHUNKS)


def fold_train_test_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the class distribution of the training and test sets for each of the 100 folds."""
    trial_folds = build_trial_folds(spark, sf_dir, FOLDS, TRAIN_ONLY_CHUNKS)
    return folds.fold_class_balance(trial_folds, "trial_id")
