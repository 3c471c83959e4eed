"""Test the CSV jobs on files with differing headers, using Python's CSV reader as the reference.

All file contents here, including the malformed lines, are synthetic test data.
"""

from __future__ import annotations

import csv
import math
import re
from fractions import Fraction
from itertools import product

import pandas as pd
import pytest
from pytest import approx

from foldwood.cli import main
from foldwood.datasets import PASSENGER_FEATURES, PASSENGER_NUMBERS
from foldwood.errors import EmptyTrainingSetError
from foldwood.jobs.correlation import ALL_FILES, correlate_csv
from foldwood.jobs.csv_prediction import predict_unlabelled
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_lines_df,
    to_sorted_records,
    write_files,
)

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,"]*)'
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

EDGE_CASE_FILES = [
    [
        "id,x,x,note,same",
        "900000000000001,1,a,u,.3",
        '900000000000003,"2.5",b,,.3',
        "1,2",
        '"1',
    ],
    [
        'same,"a ""b"".c",id,note',
        ".3,1e300,900000000000002,1",
        ".3,-1e300,900000000000009,2",
    ],
    ["X,x,scope", "1,,7", ",4,", "X,x,scope", '3,"",5', ",-2,", "4,,1e999"],
    ["tiny,x", "1e-200,1", "3e-200,7", "2e-200,2"],
    ["id,x"],
    ['"broken,x', "1,2"],
    ["", "1", "", "2"],
]


def records(lines_df, normalize_name=str) -> list[tuple[int, int, dict]]:
    """Parse data lines into (file_id, line_no, non-empty fields by column name).

    If a header has duplicate column names, only the first occurrence is used.
    """
    headers, parsed = {}, []
    for file_id, line_no, text in to_sorted_records(lines_df):
        if not re.fullmatch(f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*", text):
            continue
        fields = next(csv.reader([text])) or [""]
        if line_no == 1:
            headers[file_id] = text, list(map(normalize_name, fields))
        header, columns = headers.get(file_id, (None, []))
        if text != header and len(fields) == len(columns):
            values = {name: fields[columns.index(name)] for name in columns}
            parsed.append(
                (file_id, line_no, {name: v for name, v in values.items() if v})
            )
    return parsed


def number(text) -> float:
    is_number = (
        isinstance(text, str)
        and re.fullmatch(DECIMAL_PATTERN, text)
        and math.isfinite(float(text))
    )
    return float(text) if is_number else math.nan


def pearson_correlation(pairs: list[tuple[Fraction, Fraction]]) -> float | None:
    def comoment(i: int, j: int) -> Fraction:
        products = len(pairs) * sum(pair[i] * pair[j] for pair in pairs)
        return products - sum(pair[i] for pair in pairs) * sum(
            pair[j] for pair in pairs
        )

    cov = comoment(0, 1)
    var_product = comoment(0, 0) * comoment(1, 1)
    return (
        (1 if cov > 0 else -1) * math.sqrt(cov**2 / var_product)
        if var_product
        else None
    )


def compute_expected_correlations(lines_df) -> list[tuple]:
    rows_by_scope, correlations = {}, []
    for file_id, _, values in records(lines_df):
        for scope in (ALL_FILES, str(file_id)):
            rows_by_scope.setdefault(scope, []).append(
                {name: number(v) for name, v in values.items()}
            )
    for scope, rows in rows_by_scope.items():
        non_numeric_cols = {
            name for row in rows for name in row if math.isnan(row[name])
        }
        for a, b in product(
            {name for row in rows for name in row} - non_numeric_cols, repeat=2
        ):
            pairs = [
                (Fraction(row[a]), Fraction(row[b]))
                for row in rows
                if a in row and b in row
            ]
            correlations.append((scope, a, b, len(pairs), pearson_correlation(pairs)))
    return correlations


def test_manifest_correlations_match_exact_arithmetic(tables):
    expected = compute_expected_correlations(tables.table("manifest_lines"))
    assert expected
    assert_same_rows(tables.query("csv_correlation_report"), expected, 1e-9)


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_correlations_handle_differing_headers_and_extreme_values(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    lines_df = create_lines_df(spark, *EDGE_CASE_FILES)
    assert_same_rows(
        correlate_csv(spark, lines_df, per_file=True),
        compute_expected_correlations(lines_df),
        1e-9,
    )


def test_correlations_are_empty_without_numeric_columns(spark):
    assert correlate_csv(
        spark, create_lines_df(spark, ["a,b", "x,"]), per_file=True
    ).isEmpty()


def test_unlabelled_manifest_predictions_match_maximum_likelihood_fit(tables):
    parsed = records(tables.table("manifest_lines"), str.lower)
    index = pd.MultiIndex.from_tuples([record[:2] for record in parsed])
    raw_df = pd.DataFrame(
        [record[2] for record in parsed], index, ["survived", *PASSENGER_FEATURES]
    )
    df = raw_df.assign(**{name: raw_df[name].map(number) for name in PASSENGER_NUMBERS})
    df = df.assign(label=raw_df.survived.map(number)).dropna(subset=PASSENGER_FEATURES)
    train_df = df[df.label.isin([0, 1])]
    unlabelled_df = df[df.survived.isna()]

    actual = tables.frame("survival_csv_prediction").set_index(["file_id", "line_no"])
    assert sorted(actual.index) == sorted(raw_df.index[raw_df.survived.isna()])
    assert (actual.n_train == len(train_df)).all()
    assert sorted(actual.index[actual.status != "incomplete"]) == sorted(
        unlabelled_df.index
    )
    assert ((actual.status == "scored") == actual.prediction.notna()).all()
    assert ((actual.probability > 0.5) == (actual.prediction == 1)).all()

    unlabelled_df = unlabelled_df[
        ~brute_force.has_one_sided_category(train_df, unlabelled_df)
    ]
    probabilities, _ = brute_force.predict_survival_probabilities(
        train_df, unlabelled_df, PASSENGER_FEATURES
    )
    assert actual.probability[unlabelled_df.index].to_numpy() == approx(
        probabilities, abs=0.01, nan_ok=True
    )


def test_columns_are_resolved_by_name_per_file(spark, tmp_path, caplog):
    # The positive rate of the "paid" label is 1/4 at size 1 and 3/4 at size 2.
    labelled = [
        "1,1,a",
        "0,1,a",
        "0.0,1,a",
        "-0,1,a",
        "0,2,a",
        "1e0,2,a",
        '"1",2,a',
        "+1,2,a",
    ]
    input_dir = write_files(
        tmp_path / "in",
        [
            "Paid,size.cm,status",
            *labelled,
            "2,1,a",
            " 1,1,a",
            "1,1e999,a",
            '"",2,a',
            ",2,a,",
        ],
        ["STATUS,extra,Size.cm,size.cm", "a,?,1,2", "A,?,1,2", "a,?, 1,2", 'a,",1,2'],
        ["paid,status", ",a"],
    )
    options = ["--label", "paid", "--numbers", "size.cm", "--categories", "Status"]
    main(["predict", input_dir, str(tmp_path / "out"), *options])
    expected = [
        (1, 13, "scored", 0.75, 1, 8),
        (2, 2, "scored", 0.25, 0, 8),
        (2, 3, "unseen", None, None, 8),
        (2, 4, "incomplete", None, None, 8),
        (3, 2, "incomplete", None, None, 8),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected, 1e-3)
    assert re.search(r"extra +string", caplog.text)


def test_prediction_raises_without_labelled_rows(spark, tmp_path):
    with pytest.raises(EmptyTrainingSetError):
        predict_unlabelled(
            spark, create_lines_df(spark, ["Survived,Age", ",3"]), str(tmp_path / "out")
        )
