"""Secret detection and redaction as map-only transformations with no shuffle.

Regex rules match well-known credential formats. Other random strings are detected by how poorly
they compress under a BPE vocabulary: prose and identifiers average three or more characters per
token, while random alphanumeric strings average fewer than two.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.llm.spans import SPANS_SCHEMA
from foldwood.llm.texts import cache_per_worker, make_text_udf
from foldwood.llm.vocabularies import SPLIT_PATTERN

# Detection rules: an assignment to a sensitive name, a cloud access key ID, and a long hex string.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 8

RANDOM_KIND = "random"
MIN_RANDOM_LENGTH = 20
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}={{0,2}}"

# Strings that look random but are public: digests, UUIDs, ULIDs, content IDs and plain numbers.
ALLOWLIST_PATTERNS = (
    r"(?:0x)?(?:[0-9A-Fa-f]{8}){4,16}",
    r"(?:md5|sha(?:1|224|256|384|512))-.*",
    r"(?:[A-Za-z]+[/_-])*[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    r"[0-9+/_=-]+",
)
# Labels that immediately precede a digest or encoded data.
ALLOWLIST_LABEL_PATTERN = (
    r"(?i)(?:(?:md5|sha-?[0-9]+)(?:sum)?|checksum|digest|commit|etag|base64)\W{1,4}$"
)
# Identifiers and paths consist of words, optionally in camel case or with a numeric suffix.
IDENTIFIER_PART = r"(?:[A-Z]+|[A-Z]*[a-z]+(?:[A-Z]{1,5}[a-z]{2,})*)?[0-9]*"

_KINDS = (*RULES, RANDOM_KIND)
_LABEL_LOOKBEHIND_CHARS = 24
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    max_ratio: float = 2.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` in code points, sorted by start and kind.

    Each rule in ``RULES`` yields its leftmost non-overlapping matches; different kinds may overlap.
    A ``random`` span has fewer than ``max_ratio`` characters per token under ``ranks``, is not an
    allowlisted digest or identifier, and is not contained in a rule match. Null and empty texts
    have no spans. Each row is scanned in full and independently, including duplicates.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession, lambda: SecretScanner(ranks, max_ratio)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(get_scanner().scan(texts))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "secrets", make_text_udf(docs.sparkSession, scan_batch, SPANS_SCHEMA)(text_col)
    )


def redact_secrets(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    max_ratio: float = 2.0,
    replacement: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``replacement``, merging overlaps.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession, lambda: SecretScanner(ranks, max_ratio)
    )

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row, spans in get_scanner().scan(texts):
            redacted_texts[row] = _redact_spans(texts[row].as_py(), spans, replacement)
        return pa.array(redacted_texts, pa.string())

    redacted = make_text_udf(docs.sparkSession, redact_batch, "string")(text_col)
    return docs.withColumn(text_col, F.coalesce(redacted, text_col))


class SecretScanner:
    """Detects secrets in batches of texts."""

    def __init__(self, ranks: Mapping[bytes, int], max_ratio: float):
        self._max_ratio = max_ratio
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Yield ``(row, spans)`` for each text that contains a secret."""
        # Prefilter with Arrow, whose regex engine is much faster than Python's.
        may_match = {
            kind: pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            for kind, pattern in (RULES | {RANDOM_KIND: CANDIDATE_PATTERN}).items()
        }
        for row in np.flatnonzero(np.any(list(may_match.values()), axis=0)).tolist():
            text = texts[row].as_py()
            spans = [
                s
                for kind in RULES
                if may_match[kind][row]
                for s in _find_rule_spans(kind, text)
            ]
            spans.sort(key=_span_sort_key)
            if may_match[RANDOM_KIND][row]:
                spans = sorted(
                    [*spans, *self._random_spans(text, spans)], key=_span_sort_key
                )
            if spans:
                yield row, spans

    def _random_spans(self, text: str, rule_spans: list[Span]) -> Iterator[Span]:
        starts = [span.start for span in rule_spans]
        running_max_end = [0, *accumulate((span.end for span in rule_spans), max)]
        for match in re.finditer(CANDIDATE_PATTERN, text):
            start, end = match.span()
            if running_max_end[bisect_right(starts, start)] >= end:
                continue
            if _is_allowlisted(
                match[0], text[max(start - _LABEL_LOOKBEHIND_CHARS, 0) : start]
            ):
                continue
            if end - start < self._max_ratio * len(
                self._encoding.encode_ordinary(match[0])
            ):
                yield Span(RANDOM_KIND, start, end)


def _find_rule_spans(kind: str, text: str) -> Iterator[Span]:
    for match in re.finditer(RULES[kind], text, re.ASCII):
        if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
            yield Span(kind, *match.span())


def _is_allowlisted(candidate: str, preceding_text: str) -> bool:
    parts = re.split(r"[+/_=-]", candidate)
    return (
        all(re.fullmatch(IDENTIFIER_PART, part) for part in parts)
        or any(re.fullmatch(pattern, candidate) for pattern in ALLOWLIST_PATTERNS)
        or re.search(ALLOWLIST_LABEL_PATTERN, preceding_text) is not None
    )


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, _KINDS.index(span.kind)


def _redact_spans(text: str, spans: list[Span], replacement: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
