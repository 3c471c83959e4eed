"""Regex patterns for PII candidate spans, and feature extraction for the span classifier.

All logic uses column expressions. Quantifiers are possessive or bounded so that Java's regex
engine runs in linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwood.llm.spans import find_regex_spans


class SpanPattern(NamedTuple):
    """A regex ``pattern`` and a cheaper prefilter, ``clue``, to skip texts that cannot match."""

    clue: str
    pattern: str


# High-precision rules: matches that pass validation are always treated as PII.
RULES = {
    "email": SpanPattern(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": SpanPattern(r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": SpanPattern("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": SpanPattern(r"\+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# High-recall patterns: these overlap the rules and each other, and yield many false positives.
CANDIDATE_PATTERNS = {
    "mailbox": SpanPattern(
        r"[\[(]at|dot",
        r"(?<![\w.%+-])[\w.%+-]++(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)"
        r"[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.)[\w-]++)++",
    ),
    "host": SpanPattern(
        ":[0-9A-Fa-f]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"
    ),
    "telephone": SpanPattern(
        "[0-9]", r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}(?!\w)"
    ),
    "ssn": SpanPattern(
        "[0-9]", r"(?<![\w-])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![\w-])"
    ),
    "account": SpanPattern(
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
    "birthdate": SpanPattern(
        "[0-9]", r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?!\.?\w)"
    ),
}

# Keywords that indicate a span's category when they appear shortly before it.
CONTEXT_KEYWORDS = {
    "contact": "call|phone|tel|telephone|telefon|mobile|cell|fax|mail|email|write|contact|reach",
    "identity": "ssn|social security|taxpayer|insurance number",
    "banking": "iban|account|konto|compte|cuenta|transfer|pay",
    "birth": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "network": "ip|ipv6|address|client|host|login",
    "impersonal": "order|invoice|version|isbn|serial|part|sku|ticket|build|release|total|updated"
    "|published|page|pages|model",
}
UNITS = r"%|km|kg|ms|mb|gb|bytes|usd|eur|units|items|views"
FORMAT_PATTERNS = ("[0-9]", "[A-Za-z]", r"\x20", "-", r"\.", "/", ":", r"[\[(]")

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_rule_spans(text: Column) -> Column:
    """Return the ``RULES`` matches that pass validation. Rejected matches are not rescanned."""
    validators: dict[str, Callable[[Column], Column]] = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span.value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda span: _count_matches(span.value, "[0-9]").between(12, 19)
        & _passes_luhn(span.value),
        "phone": lambda span: _count_matches(span.value, "[0-9]").between(9, 15),
    }
    return F.concat(
        *(
            F.filter(_find_pattern_spans(text, kind, RULES[kind]), validator)
            for kind, validator in validators.items()
        )
    )


def find_candidate_spans(text: Column) -> Column:
    """Return the ``CANDIDATE_PATTERNS`` matches with their format and context ``features``."""
    spans = F.concat(
        *(
            _find_pattern_spans(text, kind, span_pattern)
            for kind, span_pattern in CANDIDATE_PATTERNS.items()
        )
    )
    return F.transform(spans, lambda span: span.withField("features", _features(span)))


def _find_pattern_spans(text: Column, kind: str, span_pattern: SpanPattern) -> Column:
    return find_regex_spans(
        F.when(text.rlike(span_pattern.clue), text).otherwise(""),
        kind,
        span_pattern.pattern,
    )


def _features(span: Column) -> Column:
    value, left_context = span.value, span.before
    features = [
        *(span.kind == kind for kind in CANDIDATE_PATTERNS),
        *(_count_matches(value, pattern) for pattern in FORMAT_PATTERNS),
        F.length(value),
        F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9A-Za-z]+", 0)),
        value.rlike(r"^\(?0"),
        value.rlike(r"::|\Wdot\W"),
        *(
            left_context.rlike(rf"(?i)\b(?:{keywords})\b[^.!?\n]{{0,16}}\.?\W*\z")
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        left_context.rlike(r"[0-9]\W?\z"),
        span.after.rlike(r"^\W?[0-9]"),
        span.after.rlike(rf"(?i)^\x20?(?:{UNITS})(?!\w)"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _passes_luhn(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, idx: Column) -> Column:
        product = digit.cast("int") * (1 + idx % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(digits, apply_luhn_weight), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )
