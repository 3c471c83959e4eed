"""Select, clean and split labelled data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from foldwood.functions.expressions import all_of, array_literal, hash_to_uniform
from foldwood.functions.numbers import is_finite

SEED = 12345
TEST_FRACTION = 0.3
BASELINE = "baseline"


def select_labelled(
    df: DataFrame,
    target_col: str,
    features: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, the target column aliased as ``label``, and the features."""
    return df.select(*passthrough_cols, F.col(target_col).alias("label"), *features)


def is_complete(df: DataFrame, columns: Sequence[str], finite: bool = False) -> Column:
    """Return true where ``columns`` have no nulls or NaNs, nor infinities if ``finite`` is set."""
    conditions = [F.isnotnull(name) for name in columns]
    for name in columns:
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            conditions.append(is_finite(F.col(name)) if finite else ~F.isnan(name))
    return all_of(conditions)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str], finite: bool = False
) -> DataFrame:
    """Drop rows with missing values. Unlike ``dropna``, null checks are pushed down to the scan."""
    return df.filter(is_complete(df, columns, finite))


def with_split_side(df: DataFrame, feature: str, threshold: float) -> DataFrame:
    """Add ``side``: T if ``feature >= threshold``, F if below, and null if the feature is null."""
    meets_threshold = F.col(feature) >= threshold
    return df.withColumn(
        "side", F.when(meets_threshold, "T").when(~meets_threshold, "F")
    )


def partition_by_threshold(
    df: DataFrame, feature: str, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return rows with ``feature >= threshold`` and rows below it, allowing predicate pushdown."""
    return df.filter(F.col(feature) >= threshold), df.filter(F.col(feature) < threshold)


def with_test_flag(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` for an unstratified random train/test split.

    Unlike ``randomSplit``, assignment depends only on a row's keys and the seed, so it is stable
    across reruns, repartitioning, feature changes and added rows.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return df.withColumn("is_test", hash_to_uniform(keys, seed) < test_share)


def compute_feature_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each feature in a single pass."""
    return df.agg(*(F.avg(name).alias(name) for name in features)).first().asDict()


def build_constant_variants(
    df: DataFrame, constants: Mapping[str, float], with_baseline: bool = False
) -> DataFrame:
    """Replicate the rows once per entry in ``constants``, setting that column to its constant.

    ``variant`` names the overwritten column, or is ``BASELINE`` on the optional unchanged copy.
    """
    variants = [BASELINE, *constants] if with_baseline else constants
    replicated_df = df.select(
        F.explode(array_literal(variants, "string")).alias("variant"), "*"
    )
    return replicated_df.withColumns(
        {
            name: F.when(F.col("variant") == name, F.lit(value)).otherwise(F.col(name))
            for name, value in constants.items()
        }
    )


def build_mean_replaced_variants(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build one ablation dataset per feature, replacing all of its values with its mean."""
    doubles_df = df.withColumns({name: F.col(name).cast("double") for name in features})
    return build_constant_variants(doubles_df, compute_feature_means(df, features))
