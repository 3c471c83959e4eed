"""Known-answer and edge-case tests for the general-purpose operators."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pytest import approx

from foldwood.datasets import PASSENGER_FEATURES
from foldwood.errors import TooFewRowsError
from foldwood.operators import metrics, ordering, pipelines, prepare, profile
from foldwood.operators.correlation import correlation_matrix
from foldwood.operators.encoding import FeatureEncoder
from foldwood.operators.folds import contiguous_folds, numbered_chunks
from foldwood.operators.ordering import KeyRanges, RowOrder, with_running_totals
from foldwood.plans.inputs import load_training_passengers
from foldwood.runtime import create_local_dataframe
from tests.brute_force import assign_chunks
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ten_predictions(spark):
    pairs = "LL LL LL LR BB BL RR RR RL RB".split()
    return create_local_dataframe(spark, pairs, "label string, prediction string")


def test_one_vs_rest_counts_for_both_counting_modes(ten_predictions):
    confusion_df = metrics.compute_confusion_counts(ten_predictions)
    assert_same_rows(
        metrics.one_vs_rest_counts(confusion_df, countings=metrics.COUNTINGS),
        [
            ("standard", "B", 2, 1, 7, 1, 1),
            ("standard", "L", 4, 3, 4, 2, 1),
            ("standard", "R", 4, 2, 5, 1, 2),
            ("by_correctness", "B", 2, 2, 4, 6, 2),
            ("by_correctness", "L", 4, 4, 4, 4, 2),
            ("by_correctness", "R", 4, 3, 3, 5, 3),
        ],
    )


def test_accuracy_confidence_interval(ten_predictions):
    interval_df = metrics.accuracy_interval(
        metrics.compute_confusion_counts(ten_predictions)
    )
    assert_same_rows(
        interval_df, [(10, 6, 0.6, 0.303642, 0.296358, 0.903642)], tolerance=1e-6
    )


def test_weighted_metrics_match_mllib(ten_predictions):
    numeric_df = ten_predictions.selectExpr(
        "double(ascii(label)) AS label", "double(ascii(prediction)) AS prediction"
    )
    actual = metrics.compute_weighted_metrics(
        metrics.compute_confusion_counts(numeric_df)
    ).first()
    mllib_names = {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1": "f1",
    }
    for metric, mllib_name in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert actual[metric] == approx(evaluator.evaluate(numeric_df))


def test_split_ratio_holds_across_labels_and_id_ranges(tables):
    rows = tables.frame("train_test_split").sort_values("passenger_id")
    half = len(rows) // 2
    for subset in (
        rows,
        rows[:half],
        rows[half:],
        rows[rows.label == 0],
        rows[rows.label == 1],
    ):
        assert subset.is_test.sum() == approx(
            0.3 * len(subset), abs=2 * len(subset) ** 0.5
        )


def test_split_assignment_depends_only_on_key_and_seed(spark):
    def get_test_ids(df, **options):
        flagged_df = prepare.with_test_flag(df, ["id"], **options)
        return {row.id for row in flagged_df.filter("is_test AND id < 500").collect()}

    large_df = spark.range(2_000).repartition(3).withColumn("x", F.rand())
    assert (
        get_test_ids(spark.range(500))
        == get_test_ids(large_df)
        != get_test_ids(large_df, seed=1)
    )


def test_drops_incomplete_rows(spark):
    values = [(1.0, ""), (math.inf, "a"), (math.nan, "a"), (None, "a"), (1.0, None)]
    df = create_local_dataframe(spark, values, "x double, text string")
    assert_same_rows(prepare.drop_incomplete(df, df.columns), values[:2])
    assert_same_rows(prepare.drop_incomplete(df, df.columns, finite=True), values[:1])


def test_partition_by_threshold_compares_numerically(spark):
    df = create_local_dataframe(spark, [(2,), (3,), (10,), (None,)], "x int")
    true_df, false_df = prepare.partition_by_threshold(df, "x", 3)
    assert_same_rows(true_df, [(3,), (10,)])
    assert_same_rows(false_df, [(2,)])


@pytest.mark.parametrize(("n_rows", "of_x"), [(0, None), (1, None), (999, 1.0)])
def test_correlation_is_null_for_constant_column(spark, n_rows, of_x):
    df = spark.range(n_rows).selectExpr("id AS x", "0.1D AS flat")
    undefined = [
        (*pair, n_rows, None)
        for pair in [("x", "flat"), ("flat", "x"), ("flat", "flat")]
    ]
    assert_same_rows(
        correlation_matrix(df, df.columns), [("x", "x", n_rows, of_x), *undefined]
    )


def test_encoder_vectors_match_mllib_stages(spark):
    df = create_local_dataframe(
        spark, list(zip([0.0, 1.5, 2.0, 3.0], "bacc")), "x double, kind string"
    )
    stages = [
        StringIndexer(inputCol="kind", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="hot"),
        VectorAssembler(inputCols=["hot", "x"], outputCol="theirs"),
        FeatureEncoder(inputCols=["kind", "x"]),
    ]
    for row in Pipeline(stages=stages).fit(df).transform(df).collect():
        assert row.features.toArray().tolist() == row.theirs.toArray().tolist()


def test_encoder_omits_single_category_feature(spark):
    df = create_local_dataframe(spark, [("", 2.0)], "kind string, x double")
    encoder = FeatureEncoder(inputCols=df.columns).fit(df)
    assert_same_rows(encoder.term_table(spark), [(0, "x")])
    assert encoder.transform(df).first().features.toArray().tolist() == [2.0]


def test_encoder_uses_lookup_table_for_high_cardinality_feature(spark):
    df = spark.range(250_000).selectExpr("string(id) AS name")
    encoder = FeatureEncoder(inputCols=["name"]).fit(df)
    assert encoder.width == 249_999 and not encoder.isSet(encoder.categories)
    assert encoder.transform(
        df.filter("name = '10'")
    ).first().features.indices.tolist() == [2]


def test_profile_lists_columns_of_empty_table(odd):
    profile_df = profile.describe_first_row(
        odd.table("passengers").filter("FALSE"), ["passenger_id"]
    )
    assert_same_rows(
        profile_df.select("position", "number_value"), zip(range(13), [None] * 13)
    )


@pytest.mark.parametrize(
    "classifier", [pipelines.logistic_regression, pipelines.binned_tree]
)
def test_expression_based_scoring_matches_mllib(odd, classifier):
    df = load_training_passengers(odd.spark, odd.folder)
    model = pipelines.fit_pipeline(df, PASSENGER_FEATURES, classifier())
    actual = pipelines.score(model, df).select(
        "passenger_id", "probability", "prediction"
    )
    expected = model.transform(df).collect()
    assert_same_rows(
        actual, [(r.passenger_id, r.probability[1], r.prediction) for r in expected]
    )


@pytest.mark.parametrize(("n_rows", "n_chunks"), [(625, 101), (7, 7), (40, 4)])
def test_both_chunking_methods_put_larger_chunks_first(
    spark, tiny_limits, n_rows, n_chunks
):
    df = spark.range(n_rows).selectExpr("id * id * id - 50 AS key").repartition(3)
    expected = [
        (i**3 - 50, chunk) for i, chunk in enumerate(assign_chunks(n_rows, n_chunks))
    ]
    assert_same_rows(contiguous_folds(df, ["key"], n_chunks).rows, expected)
    assert_same_rows(
        numbered_chunks(df, ["key"], n_chunks).drop("row_position"), expected
    )


def test_folds_return_training_and_test_rows(spark):
    folds = contiguous_folds(spark.range(7), ["id"], n_folds=2, train_only_chunks=1)
    assert sorted(row.id for row in folds.test_rows(1).collect()) == [3, 4]
    assert sorted(row.id for row in folds.training_rows(1).collect()) == [0, 1, 2, 5, 6]
    with pytest.raises(ValueError, match="not among the folds"):
        folds.test_rows(2)


@pytest.mark.parametrize("cut", [contiguous_folds, numbered_chunks])
@pytest.mark.parametrize("n_rows", [0, 4])
def test_chunking_raises_on_fewer_rows_than_chunks(spark, cut, n_rows):
    with pytest.raises(TooFewRowsError):
        cut(spark.range(n_rows), ["id"], 5)


def test_row_numbering_with_string_and_timestamp_keys(spark, tiny_limits):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    texts = sorted(["", " ", '"', "'", "\\", "a", "Ø", "ｋ", "\U0001f6a2"])
    keys = [
        (text, start + timedelta(microseconds=i)) for text in texts for i in range(9)
    ]
    order = RowOrder(
        create_local_dataframe(spark, keys[::-1], "text string, at timestamp"),
        ["text", "at"],
    )
    assert_same_rows(
        order.numbered(), [(*key, index) for index, key in enumerate(keys)]
    )


def test_key_ranges_are_balanced_and_capped_with_skewed_keys(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, exp(id / 100)) AS key")
    ranged_df = KeyRanges.over(df, ["key"], spacing=100).assign(df, "range")
    assert (
        ranged_df.distinct().groupBy("range").count().agg(F.max("count")).first()[0]
        < 1_200
    )
    monkeypatch.setattr(ordering, "MAX_RANGES", 16)
    assert len(KeyRanges.over(df, ["key"], spacing=100).cuts) == 15


@pytest.mark.parametrize("n_rows", [10_000, 1_000_000])
def test_range_boundary_sample_does_not_grow_with_row_count(spark, monkeypatch, n_rows):
    dataframe_cls = type(spark.range(0))
    sample_sizes = []
    original_order_by = dataframe_cls.orderBy

    def spy_order_by(df, *keys):
        sample_sizes.append(df.count())
        return original_order_by(df, *keys)

    monkeypatch.setattr(ordering, "MAX_RANGES", 16)
    monkeypatch.setattr(dataframe_cls, "orderBy", spy_order_by)
    KeyRanges.over(spark.range(n_rows), ["id"], spacing=10)
    assert 16 <= sum(sample_sizes) <= 64


@pytest.mark.parametrize("spacing", [3, 10**9])
def test_running_totals_include_null_group(spark, spacing):
    df = spark.range(60).selectExpr("nullif(id % 3, 0) AS team", "id", "id AS w")
    totals_df = with_running_totals(
        df, ["w"], ["team"], KeyRanges.over(df, ["id"], spacing)
    )
    expected = [
        (i, np.arange(i % 3, i, 3).sum(), np.arange(i % 3, 60, 3).sum())
        for i in range(60)
    ]
    assert_same_rows(totals_df.select("id", "w_before", "w_total"), expected)
