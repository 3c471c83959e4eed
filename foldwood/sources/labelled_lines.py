"""Parser for headerless, comma-separated lines of a class label followed by integer features."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import prevent_pushdown
from foldwood.functions.numbers import is_full_match
from foldwood.sources.ingest import BLANK, OK
from foldwood.sources.text_files import LINE_KEYS

BAD = "bad"


def parse_labelled_lines(
    lines: DataFrame, labels: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add ``status`` and, for ``OK`` lines, ``label`` and the integer feature columns.

    A valid line has one of ``labels`` followed by one integer per feature, without signs, quotes or
    whitespace. All other lines are marked ``BLANK`` or ``BAD``.
    """
    text = F.col("line_text")
    pattern = f"(?:{'|'.join(map(re.escape, labels))})(?:,[0-9]++){{{len(features)}}}"
    feature_values = F.expr(
        f"try_cast(slice(_fields, 2, {len(features)}) AS array<int>)"
    )
    status = (
        F.when(text == "", BLANK)
        .when(
            F.expr(
                " AND ".join(f"_numbers[{i}] IS NOT NULL" for i in range(len(features)))
            ),
            OK,
        )
        .otherwise(BAD)
    )
    fields = F.when(is_full_match(text, pattern), F.split(text, ","))
    return (
        lines.withColumn("_fields", prevent_pushdown(fields))
        .withColumn("_numbers", prevent_pushdown(feature_values))
        .withColumn("status", prevent_pushdown(status))
        .selectExpr(
            *LINE_KEYS,
            "status",
            f"IF(status = '{OK}', _fields[0], NULL) AS label",
            *(
                f"IF(status = '{OK}', _numbers[{i}], NULL) AS `{f}`"
                for i, f in enumerate(features)
            ),
            "line_text",
        )
    )
