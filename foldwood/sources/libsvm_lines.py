"""LIBSVM (``label index:value ...``) parser that, unlike Spark's, tolerates malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import prevent_pushdown
from foldwood.functions.numbers import DECIMAL, INTEGER, is_full_match
from foldwood.sources.ingest import OK
from foldwood.sources.text_files import LINE_KEYS

SKIPPED = "skipped"
MALFORMED = "malformed"

_MAX_INDEX = 2**31 - 1
_SAMPLE_PATTERN = rf" *+{DECIMAL}(?: ++{INTEGER}:{DECIMAL})*+ *+"
_EMPTY_OR_COMMENT_PATTERN = r"\A *+(?:#|\z)"

_WITHIN_LIMITS = f"""
    abs(_label) < double('inf') AND (size(_indices) = 0 OR (
        array_min(_indices) >= 1 AND array_max(_indices) <= {_MAX_INDEX}
        AND _indices = sort_array(array_distinct(_indices))
        AND array_min(_values) > double('-inf') AND array_max(_values) < double('inf')))"""


def parse_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and, for ``OK`` lines, ``label``, 0-based ``positions`` and ``values``.

    Empty and comment lines are ``SKIPPED``. A line is ``MALFORMED`` unless its numbers are finite
    and its indices are strictly increasing, positive 32-bit integers. Explicit zeros are preserved.
    """
    text = F.col("line_text")
    sample = F.col("_sample")
    parsed_sample = F.struct(
        F.substring_index(F.ltrim(sample), " ", 1).cast("double").alias("_label"),
        F.regexp_extract_all(sample, F.lit(" ([^ :]++):"))
        .cast("array<double>")
        .alias("_indices"),
        F.regexp_extract_all(sample, F.lit(":([^ ]++)"))
        .cast("array<double>")
        .alias("_values"),
    )
    status = (
        F.when(F.expr(_WITHIN_LIMITS), OK)
        .when(text.rlike(_EMPTY_OR_COMMENT_PATTERN), SKIPPED)
        .otherwise(MALFORMED)
    )
    return (
        lines.withColumn(
            "_sample",
            prevent_pushdown(F.when(is_full_match(text, _SAMPLE_PATTERN), text)),
        )
        .withColumn("_numbers", prevent_pushdown(parsed_sample))
        .select(*LINE_KEYS, "line_text", "_numbers.*")
        .withColumn("status", prevent_pushdown(status))
        .selectExpr(
            *LINE_KEYS,
            "status",
            f"IF(status = '{OK}', _label, NULL) AS label",
            f"IF(status = '{OK}', transform(_indices, i -> int(i) - 1), NULL) AS positions",
            f"IF(status = '{OK}', _values, NULL) AS values",
            "line_text",
        )
    )
