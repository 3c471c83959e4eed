"""Column alignment and schema inference for CSV files with a header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.errors import UnusableInputError
from foldwood.functions.csv_fields import parse_csv_fields, field_text
from foldwood.functions.expressions import array_literal, prevent_pushdown, quoted
from foldwood.functions.numbers import (
    DECIMAL,
    INTEGER,
    decimal_or_null,
    is_finite,
    is_full_match,
)
from foldwood.operators.joins import lookup_join
from foldwood.runtime import checkpoint
from foldwood.sources.csv_lines import parse_csv_records
from foldwood.sources.ingest import get_accepted_rows, get_rejected_lines
from foldwood.sources.text_files import LINE_KEYS, LineSource, load_lines

# Type widening order: a value that fits one type also fits all later ones.
_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV lines after the header, each with a ``status`` and a ``record`` struct."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid rows, with only the source columns."""
        return get_accepted_rows(self.lines).select("record.*")

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines, with their line keys, ``reason`` and raw text."""
        return get_rejected_lines(self.lines)


def read_csv(spark: SparkSession, source: LineSource, strict: bool = True) -> CsvTable:
    """Read CSV files using the first file's header and the narrowest types that fit all values.

    Column order may vary between files. A file with different columns raises an error when
    ``strict``, and is otherwise handled by ``align_lines_to_columns``. Empty columns are typed as
    strings.
    """
    lines = load_lines(spark, source)
    columns = checkpoint(infer_column_types(lines))
    ordered_names = F.sort_array(F.collect_list(F.struct("position", "column_name")))[
        "column_name"
    ]
    headers = columns.groupBy("file_id").agg(ordered_names.alias("names"))
    distinct_header_count = F.count_distinct(F.sort_array("names"))
    names, n_headers = headers.agg(
        F.min_by("names", "file_id"), distinct_header_count
    ).first()
    if names is None or strict and (n_headers > 1 or len(set(names)) < len(names)):
        raise UnusableInputError(
            "the files must share one header, which names no column twice"
        )

    is_selected = F.array_contains(array_literal(names, "string"), F.col("column_name"))
    types = dict(
        merge_column_types(columns.filter(is_selected)).drop("n_values").collect()
    )
    schema = ", ".join(f"{quoted(name)} {types[name]}" for name in names)
    aligned, text = align_lines_to_columns(lines, names, required=names)
    return CsvTable(parse_csv_records(aligned.filter("line_no > 1"), schema, text))


def align_lines_to_columns(
    lines: DataFrame, names: Sequence[str], required: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the lines and an expression for their text with fields reordered to match ``names``.

    Files whose header contains all ``required`` columns are aligned by name: missing columns are
    empty, extra columns are dropped, and lines that do not fit the header are null. All other files
    are assumed to be in the expected order already.
    """
    expected = array_literal(names, "string")
    actual = F.transform("names", field_text)
    has_required = (
        F.size(F.array_except(array_literal(required, "string"), actual)) == 0
    )
    indices = F.transform(
        expected, lambda name: F.array_position(actual, name).cast("int") - 1
    )
    layouts = _extract_headers(lines).filter(has_required & (actual != expected))
    layouts = layouts.select(
        "file_id", F.size("names").alias("_width"), indices.alias("_places")
    )
    if not layouts.count():
        return lines, F.col("line_text")

    fields, quote = F.col("_as_filed"), F.lit('"')
    reordered = F.transform(
        "_places", lambda i: F.concat_ws("", quote, F.get(fields, i), quote)
    )
    text = F.when(F.isnull("_places"), F.col("line_text"))
    text = text.when(F.size(fields) == F.col("_width"), F.array_join(reordered, ","))
    raw_fields = prevent_pushdown(
        F.when(F.isnotnull("_places"), parse_csv_fields(F.col("line_text")))
    )
    joined = lookup_join(lines, checkpoint(layouts), ["file_id"], "left")
    joined = joined.withColumn("_as_filed", raw_fields)
    return joined.withColumn("_aligned", prevent_pushdown(text)), F.col("_aligned")


def filter_data_lines(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return the keys and parsed ``fields`` of data lines that match their header's field count.

    Line 1 is the header. Lines with invalid quoting or a different field count are dropped, as are
    repeated headers and files whose header has invalid quoting. Each of ``header_exprs`` is
    evaluated once per file against the header's ``names`` and added to that file's lines.
    """
    layouts = (
        _extract_headers(lines)
        .withColumns({"width": F.size("names"), **header_exprs})
        .drop("names")
    )
    return (
        lookup_join(lines, layouts, ["file_id"])
        .filter("line_text <> header")
        .withColumn("fields", prevent_pushdown(parse_csv_fields(F.col("line_text"))))
        .filter("size(fields) = width")
        .select(*LINE_KEYS, "fields", *header_exprs)
    )


def select_fields_by_name(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Apply ``filter_data_lines`` and keep only the text of the columns in ``names``, in order.

    Matching is case-insensitive and uses the first occurrence of a duplicate header name. A field
    is null if it is empty or its column is missing from the file.
    """
    actual = F.transform("names", lambda name: F.lower(field_text(name)))
    expected = array_literal(names, "string")
    indices = F.transform(
        expected, lambda name: F.array_position(actual, F.lower(name)).cast("int") - 1
    )
    selected = F.transform(
        "places", lambda i: F.nullif(field_text(F.get("fields", i)), F.lit(""))
    )
    fields = prevent_pushdown(selected).alias("fields")
    return filter_data_lines(lines, places=indices).select(*LINE_KEYS, fields)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    return profile_columns(lines.filter("line_text <> ''")).drop("low", "high")


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute the type, ``n_values`` and numeric range (``low``, ``high``) per file and column.

    Only lines that pass ``filter_data_lines`` are profiled. Each task pre-aggregates to one row per
    file and column before the shuffle.
    """
    value = F.col("value")
    stats = (
        filter_data_lines(lines)
        .select("file_id", F.posexplode("fields").alias("position", "value"))
        .filter("value <> ''")
        .withColumn("number", decimal_or_null(value))
        .groupBy("file_id", "position")
        .agg(
            F.max(_infer_value_type(value)).alias("type"),
            F.count("*").alias("n_values"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )
    columns = _extract_headers(lines).select(
        "file_id", F.posexplode("names").alias("position", "name")
    )
    type_index = F.coalesce("type", F.lit(_STRING))
    return columns.join(stats, ["file_id", "position"], "left").select(
        "file_id",
        "position",
        field_text(F.col("name")).alias("column_name"),
        F.get(array_literal(_TYPES, "string"), type_index).alias("inferred_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "low",
        "high",
    )


def merge_column_types(columns: DataFrame) -> DataFrame:
    """Merge per-file ``infer_column_types`` results into the narrowest common type per column."""
    type_rank = F.array_position(
        array_literal(_TYPES, "string"), F.col("inferred_type")
    )
    widest_type = F.max_by("inferred_type", F.when(F.col("n_values") > 0, type_rank))
    return columns.groupBy("column_name").agg(
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    names = prevent_pushdown(parse_csv_fields(F.col("line_text"))).alias("names")
    header_lines = lines.filter("line_no = 1")
    return header_lines.select(
        "file_id", F.col("line_text").alias("header"), names
    ).dropna()


def _infer_value_type(text: Column) -> Column:
    as_long = text.try_cast("bigint")
    int_type = F.when(as_long.between(-(2**31), 2**31 - 1), _INT).when(
        as_long.isNotNull(), _BIGINT
    )
    return F.coalesce(
        F.when(is_full_match(text, INTEGER), int_type),
        F.when(is_full_match(text, DECIMAL), F.when(is_finite(text), _DOUBLE)),
        F.lit(_STRING),
    )
