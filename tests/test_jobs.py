"""End-to-end tests for the batch jobs, using line tables and file directories as input.

All file contents, including the corrupt lines, are synthetic test data.
"""

from __future__ import annotations

import logging
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pytest import approx

from foldwood.cli import main
from foldwood.datasets import MANIFEST_HEADER, PASSENGER_FEATURES, PASSENGER_NUMBERS
from foldwood.errors import EmptyTrainingSetError, TooFewRowsError, UnusableInputError
from foldwood.jobs import balance, ingest, scoring, survival, tree_updates
from foldwood.operators import pipelines
from foldwood.operators.prepare import with_test_flag
from foldwood.operators.trees.binning import collect_cut_points
from foldwood.operators.trees.leaves import summarise_leaf_updates
from foldwood.plans.catalogue import get_named_queries
from foldwood.plans.raw_files_sql import USABLE_MANIFEST_ROWS
from foldwood.plans.stored_trees_sql import LEAF_COUNTS_MERGE
from foldwood.sources.csv_files import read_csv
from foldwood.sources.tables import read_line_table
from foldwood.sources.text_files import LINE_KEYS, read_lines
from tests import brute_force
from tests.support import assert_same_rows, create_lines_df, write_files


def export_lines_table(tables, table_name: str, output_dir: Path) -> str:
    """Write a line table to disk as one text file per ``file_id``."""
    lines = tables.sql_frame(f"SELECT * FROM {table_name} ORDER BY file_id, line_no")
    return write_files(
        output_dir, *(group.line_text for _, group in lines.groupby("file_id"))
    )


def tree_accuracy(rows, features=PASSENGER_FEATURES) -> float:
    x = brute_force.design(rows, rows, features).to_numpy()
    return np.mean(
        brute_force.ReferenceTree(x, rows.label.tolist(), 5).predict(x) == rows.label
    )


def logistic_accuracy(rows) -> float:
    probs, _ = brute_force.predict_survival_probabilities(
        rows, rows, PASSENGER_FEATURES
    )
    return np.mean((probs > 0.5) == rows.label)


@pytest.mark.parametrize(
    ("query", "accuracy_on_all", "slack", "noise"),
    [
        ("survival_logistic_holdout", logistic_accuracy, 0.005, 2),
        ("survival_tree_holdout", tree_accuracy, 0.01, 3),
    ],
)
def test_survival_holdout(tables, query, accuracy_on_all, slack, noise):
    rows = tables.sql_frame(USABLE_MANIFEST_ROWS)
    result = tables.frame(query)
    counts = result.set_index(["label", "prediction"]).n
    (summary,) = (
        result.drop(columns=["label", "prediction", "n"]).drop_duplicates().itertuples()
    )
    assert sorted(counts.index) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert (
        summary.n_usable == len(rows)
        and counts.sum() == summary.n_test - summary.n_unseen
    )
    assert summary.n_test == approx(0.3 * len(rows), abs=2 * len(rows) ** 0.5)
    assert summary.accuracy == approx((counts[0, 0] + counts[1, 1]) / counts.sum())
    assert summary.recall_0 == approx(counts[0, 0] / counts[0].sum())
    tolerance = slack + noise / summary.n_test**0.5
    assert summary.accuracy == approx(accuracy_on_all(rows), abs=tolerance)


def assert_ablation_report(tables, result):
    rows = tables.sql_frame(USABLE_MANIFEST_ROWS)
    assert result.base_recall.nunique() == 1
    assert result.feature.tolist() == ["Pclass", "Age", "SibSp", "Parch", "Fare"]
    for row in result.itertuples():
        other_features = [
            name for name in PASSENGER_FEATURES if name != row.feature.lower()
        ]
        assert row.n_usable == len(rows)
        assert row.mean_value == approx(rows[row.feature.lower()].mean())
        assert row.recall_change == row.ablated_recall - row.base_recall
        assert row.importance == abs(row.recall_change)
        tolerance = 0.01 + 3 / row.n_test**0.5
        assert row.ablated_accuracy == approx(
            tree_accuracy(rows, other_features), abs=tolerance
        )


def test_survival_ablation_matches_six_independently_trained_trees(tables):
    result = tables.frame("survival_feature_ablation")
    assert_ablation_report(tables, result)
    assert_single_feature_tree_report(tables, result)


def test_survival_ablation_with_high_cardinality_feature(stray):
    assert stray.sql_frame(USABLE_MANIFEST_ROWS).embarked.nunique() > 200
    assert_single_feature_tree_report(stray, stray.frame("survival_feature_ablation"))


def test_survival_ablation_does_not_depend_on_size_limits(sample, monkeypatch):
    expected = sample.query("survival_feature_ablation").toArrow()
    monkeypatch.setattr("foldwood.operators.encoding.DENSE_WIDTH", 2)
    monkeypatch.setattr("foldwood.operators.trees.growth.TASK_VALUES", 1_500)
    assert_same_rows(sample.query("survival_feature_ablation"), expected)


def assert_single_feature_tree_report(tables, result):
    valid_df = tables.spark.createDataFrame(tables.sql(USABLE_MANIFEST_ROWS))
    df = with_test_flag(valid_df, LINE_KEYS)
    rows = df.toPandas()
    cut_points = collect_cut_points(df.where("NOT is_test"), PASSENGER_NUMBERS)
    train = rows[~rows.is_test]
    labels = rows.label[rows.is_test]

    def compute_recall_and_accuracy(**overrides) -> tuple[float, float]:
        x = brute_force.design(train, rows.assign(**overrides), PASSENGER_FEATURES)
        for name, bin_edges in zip(PASSENGER_NUMBERS, cut_points):
            x[name] = np.searchsorted(bin_edges, x[name])
        tree = brute_force.ReferenceTree(
            x[~rows.is_test].to_numpy(), train.label.tolist(), 5
        )
        x_test = x[rows.is_test].dropna()
        is_correct = labels[x_test.index] == tree.predict(x_test.to_numpy())
        return is_correct[labels == 0].mean(), is_correct.mean()

    assert result.base_recall[0] == approx(compute_recall_and_accuracy()[0])
    for row, name in zip(result.itertuples(), PASSENGER_NUMBERS):
        expected = (len(labels), *compute_recall_and_accuracy(**{name: row.mean_value}))
        assert (row.n_test, row.ablated_recall, row.ablated_accuracy) == approx(
            expected
        )


def test_refit_ablation_baseline_matches_holdout_model(tables):
    lines_df = read_line_table(tables.spark, tables.folder, "manifest_lines")
    holdout = tables.frame("survival_tree_holdout")
    result = survival.run_ablation(
        tables.spark, lines_df, pipelines.binned_tree()
    ).toPandas()
    assert_ablation_report(tables, result)
    assert set(result.n_test) == set(holdout.n_test)
    assert set(result.base_recall) == set(holdout.recall_0)


def test_holdout_reports_columns_and_scored_rows(sample, tmp_path, caplog):
    input_dir = export_lines_table(sample, "manifest_lines", tmp_path / "in")
    with caplog.at_level(logging.INFO, "foldwood"):
        report = survival.run_holdout(
            sample.spark, input_dir, pipelines.logistic_regression()
        )
    assert (
        "Columns and an example row" in caplog.text
        and "Scored test rows" in caplog.text
    )
    assert [
        row.column_name for row in report.columns.collect()
    ] == MANIFEST_HEADER.split(",")
    assert report.scored_sample.count() == 20
    assert (
        report.confusion.first().n_usable == sample.sql(USABLE_MANIFEST_ROWS).num_rows
    )


def build_manifest_lines(order: list[int], ids: range) -> list[str]:
    """Build manifest CSV lines in the given column order. Only passengers with siblings survive."""
    rows = [f"{n},{n % 2},3,N,male,{n % 5}.5,{n % 2},{n % 3},T,8,,K,x" for n in ids]
    lines = (line.split(",") for line in [f"{MANIFEST_HEADER},Extra", *rows])
    return [",".join(fields[index] for index in order) for fields in lines]


def test_survival_jobs_resolve_columns_by_name_and_report_inferred_types(spark, caplog):
    standard = list(range(12))
    swapped = [0, 1, 2, 3, 4, 5, 7, 6, 8, 9, 10, 11]
    column_orders = [standard, swapped, [12, 11, 9, 7, 6, 5, 4, 2, 1]]
    mixed_df, standard_df = (
        create_lines_df(
            spark, *(build_manifest_lines(order, range(40)) for order in orders)
        )
        for orders in (column_orders, [standard] * 3)
    )
    with caplog.at_level(logging.INFO, "foldwood"):
        report = survival.run_ablation(spark, mixed_df)
    assert caplog.text.count("SibSp: integer") == caplog.text.count("Age: double") == 2
    assert_same_rows(report, survival.run_ablation(spark, standard_df))

    columns_df = survival.run_holdout(spark, mixed_df, pipelines.binned_tree()).columns
    expected = "int int int string string double int int string int string string"
    assert [row.data_type for row in columns_df.collect()] == expected.split()


def test_jobs_raise_on_insufficient_rows(spark):
    with pytest.raises(EmptyTrainingSetError):
        survival.run_holdout(
            spark, create_lines_df(spark, [MANIFEST_HEADER]), pipelines.binned_tree()
        )
    with pytest.raises(EmptyTrainingSetError):
        survival.run_ablation(spark, create_lines_df(spark, [MANIFEST_HEADER]))
    with pytest.raises(TooFewRowsError, match="100 usable rows into 101 chunks"):
        balance.run_cross_validation(
            spark, create_lines_df(spark, ["L,2,1,1,1"] * 100 + ["bad"])
        )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = [[f"line {i}" * (i % 3) for i in range(300)], ["only"], ["", "last"]]
    input_dir = write_files(tmp_path / "in", *files)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_same_rows(
        read_lines(small_split_session, input_dir), create_lines_df(spark, *files)
    )


def test_manifest_ingest_casts_valid_rows_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid = '5,1,2,"Up, ""Made""",male,,0,0,T,7.5,,K'
    truncated = '6,1,2,"Up'
    input_dir = write_files(
        tmp_path / "in", [MANIFEST_HEADER, valid, truncated, MANIFEST_HEADER, ""]
    )
    result = ingest.ingest_manifests(spark, input_dir, str(tmp_path / "out"))
    expected_row = (
        1,
        2,
        5,
        1,
        2,
        'Up, "Made"',
        "male",
        None,
        0,
        0,
        "T",
        7.5,
        None,
        "K",
    )
    assert_same_rows(result.rows, [expected_row])
    assert_same_rows(
        result.quarantine,
        [
            (1, 3, "bad_shape", truncated),
            (1, 4, "bad_number", MANIFEST_HEADER),
            (1, 5, "blank", ""),
        ],
    )


def test_read_csv_infers_common_schema_across_files(spark, tmp_path):
    header = 'id,"unit price",note'
    input_dir = write_files(
        tmp_path / "in", [header, "1,2,3"], [header, "4294967296,2.5,x", "1,2"]
    )
    df = read_csv(spark, input_dir).rows
    assert df.dtypes == [("id", "bigint"), ("unit price", "double"), ("note", "string")]
    assert_same_rows(df, [(1, 2.0, "3"), (2**32, 2.5, "x")])
    with pytest.raises(UnusableInputError, match="share one header"):
        read_csv(spark, create_lines_df(spark, ["a,b"], ["a,c"]))


def test_empty_column_in_one_file_does_not_widen_type_to_string(spark):
    files = ["a,b,c"], ["a,b,c", "1,2.5,"], ["a,b,c", "2,,"]
    df = read_csv(spark, create_lines_df(spark, *files)).rows
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_read_csv_supports_arbitrary_column_names_and_order(spark):
    file_a = ["status,line_no,a.`b", 'x,1,"2"']
    file_b = ["a.`b,status,line_no", '4,"y,""",3', "5,6"]
    table = read_csv(spark, create_lines_df(spark, file_a, file_b))
    assert table.rows.dtypes == [
        ("status", "string"),
        ("line_no", "int"),
        ("a.`b", "int"),
    ]
    assert_same_rows(table.rows, [("x", 1, 2), ('y,"', 3, 4)])
    assert_same_rows(table.quarantine, [(2, 3, "bad_shape", "5,6")])


def test_correlate_supports_arbitrary_csv_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", ["up,note,down.x", "1,a,9", "2,b,7.5", "3,c,6"]
    )
    main(
        [
            "correlate",
            input_dir,
            "--header",
            "--output",
            str(tmp_path / "out"),
            "--quiet",
        ]
    )
    expected = [
        (a, b, 3, 1 if a == b else -1)
        for a in ("up", "down.x")
        for b in ("up", "down.x")
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


@pytest.mark.parametrize(
    ("job", "line"), [("correlate", "L,2,1,1,1"), ("elastic-net", "1 1:1")]
)
def test_jobs_without_line_numbers_skip_text_checkpoint(
    spark, tmp_path, monkeypatch, job, line
):
    monkeypatch.delattr("foldwood.sources.text_files.checkpoint")
    main([job, write_files(tmp_path / "in", [line, "0 2:1"]), "--quiet"])


def test_trial_ingest_preserves_row_order(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", ["R,1,2,30,4", "R,1,2"], ["L,10,2,3,4"])
    result = ingest.ingest_trials(spark, input_dir, str(tmp_path / "out"))
    numbered_df = result.rows.select("row_position", "label", "left_weight")
    assert_same_rows(numbered_df, [(0, "R", 1), (1, "L", 10)])
    assert_same_rows(result.quarantine, [(1, 2, "bad", "R,1,2")])


def test_libsvm_ingest_produces_sparse_vectors(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", ["-1 2:0.5 7:0", "# note", "1 9:1 8:1", "0"]
    )
    result = ingest.ingest_sparse_vectors(spark, input_dir, str(tmp_path / "out"))
    vectors = {row.label: row.features for row in result.rows.collect()}
    assert vectors == {
        -1.0: SparseVector(7, [1, 6], [0.5, 0.0]),
        0.0: SparseVector(7, [], []),
    }
    assert_same_rows(result.quarantine, [(1, 3, "malformed", "1 9:1 8:1")])


def test_ingest_does_not_overwrite_existing_output(spark, tmp_path):
    output_dir = write_files(tmp_path / "out", ["precious"])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.ingest_manifests(
            spark, create_lines_df(spark, [MANIFEST_HEADER, ""]), output_dir
        )
    assert [path.read_text() for path in Path(output_dir).iterdir()] == ["precious\n"]


def test_overlapping_and_interrupted_merges_add_each_trial_exactly_once(
    odd, tmp_path, monkeypatch
):
    trees = odd.table("rig_trees")
    trials = odd.table("balance_trials")
    state_dir = str(tmp_path)
    tree_updates.merge_trials(trees, trials.where("trial_id < 1000"), state_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tree_updates, "add_to_leaves", lambda *_: 1 / 0)
        tree_updates.merge_trials(trees, trials, state_dir)
    replayed = tree_updates.merge_trials(trees, trials.where("trial_id < 0"), state_dir)
    assert (
        summarise_leaf_updates(replayed, ["rig_id"]).where("n_added > 0").count() == 0
    )

    result = summarise_leaf_updates(
        tree_updates.merge_trials(trees, trials, state_dir), ["rig_id"]
    )
    columns = ["rig_id", "node_path", "label", "n"]
    assert_same_rows(result.select(columns), odd.sql(LEAF_COUNTS_MERGE).select(columns))


def test_load_or_fit_reuses_saved_model_and_skips_incomplete_save(odd, tmp_path):
    (tmp_path / "model-000000").mkdir()
    fitted = scoring.load_or_fit_survival_model(odd.table("passengers"), str(tmp_path))
    loaded = scoring.load_or_fit_survival_model(
        odd.table("passengers").where("FALSE"), str(tmp_path)
    )
    assert_same_rows(
        *(model.stages[0].term_table(odd.spark) for model in (loaded, fitted))
    )
    assert loaded.stages[1].coefficients == fitted.stages[1].coefficients


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("cross-validate", "balance_lines", "balance_tree_cross_validation"),
        ("correlate", "balance_lines", "balance_correlation_report"),
        ("elastic-net", "sparse_lines", "sparse_elastic_net_fit"),
    ],
)
def test_cli_output_matches_named_query(sample, tmp_path, command, table, query):
    output = str(tmp_path / "out")
    main(
        [
            command,
            export_lines_table(sample, table, tmp_path / "in"),
            "--output",
            output,
            "--quiet",
        ]
    )
    expected = sample.query(query)
    assert_same_rows(
        sample.spark.read.parquet(output).select(expected.columns), expected, 1e-8
    )


def test_cli_lists_queries_and_reports_errors(spark, tmp_path, capsys):
    main(["list"])
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_named_queries())
    with pytest.raises(SystemExit, match="cannot cut 1 usable rows"):
        main(["cross-validate", write_files(tmp_path / "in", ["L,2,1,1,1"]), "--quiet"])
