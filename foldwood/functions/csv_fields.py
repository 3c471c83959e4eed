"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting, so it cannot identify lines to quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwood.functions.numbers import is_full_match

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^,"]*+'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_ANY_LINE = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
_TEXT_BEFORE_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'


def build_line_pattern(field_patterns: Sequence[str | None]) -> str:
    """Build a regex for a correctly quoted line whose fields are empty or match their patterns.

    A pattern of ``None`` allows any text.
    """
    return ",".join(
        f'(?:"(?:{p})?+"|(?:{p})?+)' if p else _ANY_FIELD for p in field_patterns
    )


def parse_csv_fields(line: Column, pattern: str = _ANY_LINE) -> Column:
    """Split a line into fields and strip their outer quotes; null if it doesn't match ``pattern``.

    Inner quotes remain escaped; apply ``field_text`` to the fields that need unescaping.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_TEXT_BEFORE_COMMA), 1
    )
    return F.when(is_full_match(line, pattern), fields)


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``parse_csv_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))
