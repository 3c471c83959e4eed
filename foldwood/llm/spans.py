"""Column expressions for arrays of text spans. Offsets are in code points; ends are exclusive."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwood.llm.columns import bind

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
CONTEXT_CHARACTERS = 32

_SCAN_BLOCK_SIZE = 128


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def find_regex_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return each match of ``pattern`` as ``(kind, start, end, value, before, after)``.

    Spark has no function that returns all match offsets, so they are derived from the lengths of
    the matches and the gaps between them. The gaps also supply the context on either side.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            return F.struct(
                F.lit(kind).alias("kind"),
                start.alias("start"),
                (start + F.length(matches[i])).alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(_exclusive_scan(offset_deltas, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return bind(gaps, lambda gaps: build_spans(matches, gaps))

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def max_preceding_end(spans: Column) -> Column:
    """Return the maximum end of each span's predecessors, or 0. Spans must be sorted by start."""
    return _exclusive_scan(F.transform(spans, lambda span: span.end), F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement_fn(span)``; overlaps use the first replacement."""

    def rebuild_text(chars: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, prev_end: Column) -> Column:
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), replacement_fn(span)),
            )

        body = F.array_join(
            F.zip_with(spans, max_preceding_end(spans), build_segment), ""
        )
        return F.concat(body, slice_text(F.array_max(spans.end), F.size(chars)))

    def apply_replacements(spans: Column) -> Column:
        # Array slices use direct indexing, whereas each substring call would rescan from the start.
        replaced = bind(F.split(text, ""), lambda chars: rebuild_text(chars, spans))
        return F.when(F.size(spans) > 0, replaced).otherwise(text)

    return bind(spans, apply_replacements)


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of ``values`` using ``combine``, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(F.aggregate(items, F.array(initial), append), 1, F.size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, x: combine(acc, x))
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)
