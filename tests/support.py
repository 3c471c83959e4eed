"""Test helpers for running queries in Spark and DuckDB and comparing the results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwood.plans.catalogue import get_named_queries
from foldwood.runtime import create_local_dataframe
from foldwood.sources.tables import SCHEMAS, read_table


class Tables:
    """A directory of Parquet input tables, queryable from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, str(folder)
        self._duckdb = duckdb.connect(config={"threads": 2})
        for name in SCHEMAS:
            self._duckdb.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def query(self, name: str, **options) -> DataFrame:
        return get_named_queries()[name](self.spark, self.folder, **options)

    def frame(self, name: str, **options) -> pd.DataFrame:
        return self.query(name, **options).toArrow().to_pandas()

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._duckdb.sql(statement))

    def sql_frame(self, statement: str) -> pd.DataFrame:
        return self.sql(statement).to_pandas()


def create_lines_df(spark: SparkSession, *files: list[str]) -> DataFrame:
    """Create a DataFrame with one row per line, treating each list of lines as one file."""
    records = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_dataframe(spark, records, SCHEMAS["manifest_lines"])


def write_files(folder: Path, *files: list[str]) -> str:
    folder.mkdir()
    for index, lines in enumerate(files):
        (folder / f"part {index:03d}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    return str(folder)


def to_sorted_records(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, rounding the sort keys to tolerate floating-point error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    records = (
        tuple(v.timestamp() if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = to_sorted_records(actual)
    expected = to_sorted_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
