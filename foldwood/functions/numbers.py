"""Strict parsing of numeric strings and finiteness checks for numeric columns.

A plain cast would also accept whitespace, ``NaN``, ``Infinity`` and suffixes such as ``1d``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``, without ignoring a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders last); null for null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    return F.when(is_finite(value), value.cast("double"))


def decimal_or_null(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid, infinite on overflow."""
    return F.when(is_full_match(text, DECIMAL), text.try_cast("double"))
