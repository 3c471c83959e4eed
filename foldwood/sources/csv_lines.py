"""Typed parsing of CSV lines with optional double quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from foldwood.functions.csv_fields import (
    parse_csv_fields,
    field_text,
    build_line_pattern,
)
from foldwood.functions.expressions import all_of, prevent_pushdown, quoted
from foldwood.functions.numbers import DECIMAL, INTEGER, is_finite, is_full_match
from foldwood.sources.ingest import BLANK, OK
from foldwood.sources.text_files import LINE_KEYS

BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"


def parse_csv_lines(
    lines: DataFrame, schema: str, line: Column | None = None
) -> DataFrame:
    """Flatten ``parse_csv_records`` output. Field names must not collide with its other columns."""
    records = parse_csv_records(lines, schema, line)
    return records.select(*LINE_KEYS, "status", "record.*", "line_text")


def parse_csv_records(
    lines: DataFrame, schema: str, line: Column | None = None
) -> DataFrame:
    """Add ``status`` and, for ``OK`` lines, a ``record`` of the schema's string and numeric fields.

    Parses ``line``, which defaults to ``line_text``. Fields are matched by position and never
    trimmed. Empty fields, quoted or not, are null. Invalid lines are marked ``BLANK`` if empty,
    ``BAD_SHAPE`` for invalid quoting or a wrong field count, and ``BAD_NUMBER`` otherwise.
    """
    columns = StructType.fromDDL(schema)
    line = F.col("line_text") if line is None else line
    patterns, values, range_checks = [], [], []
    for index, column in enumerate(columns):
        text = F.expr(f"nullif(_fields[{index}], '')")
        value_col = f"_value{index}"
        if isinstance(column.dataType, StringType):
            patterns.append(None)
            values.append(field_text(text).alias(value_col))
        else:
            patterns.append(
                INTEGER if isinstance(column.dataType, IntegralType) else DECIMAL
            )
            values.append(
                text.try_cast(column.dataType.simpleString()).alias(value_col)
            )
            range_checks.append(is_finite(F.col(value_col)) | text.isNull())
    status = (
        F.when(F.col("line_text") == "", BLANK)
        .when(F.isnotnull("_fields") & all_of(range_checks), OK)
        .when(
            is_full_match(line, build_line_pattern([None] * len(columns))), BAD_NUMBER
        )
        .otherwise(BAD_SHAPE)
    )
    names = map(quoted, columns.names)
    field_exprs = [
        f"IF(status = '{OK}', _value{i}, NULL) AS {name}"
        for i, name in enumerate(names)
    ]
    return (
        lines.withColumn(
            "_fields",
            prevent_pushdown(parse_csv_fields(line, build_line_pattern(patterns))),
        )
        .select("*", F.inline(F.array(F.struct(*values))))
        .withColumn("status", prevent_pushdown(status))
        .selectExpr(
            *LINE_KEYS,
            "status",
            f"struct({', '.join(field_exprs)}) AS record",
            "line_text",
        )
    )
