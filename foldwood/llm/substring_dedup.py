"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

The corpus is matched against itself. The reference side is partitioned into shards of bounded size,
each indexed by a suffix automaton of its repeated substrings. Text is streamed through the automata
to compute matching statistics, and maximal matches that reach the length threshold are removed.

Matching every document against every shard would be quadratic in corpus size. Instead, anchors
route each passage to the one shard that can contain its duplicates, and skip text that has none.
Anchors are only used for routing: every removed span is an exact match verified by an automaton.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.llm.anchors import find_ngram_anchors, find_window_anchors
from foldwood.llm.columns import (
    left_join_lookup,
    bind,
    text_digest,
    make_temp_column_name,
    with_struct_fields,
)
from foldwood.llm.suffix_automaton import RepeatAutomaton
from foldwood.llm.texts import (
    WORD_PATTERN,
    limit_arrow_batches,
    cache_per_worker,
    split_words,
    make_text_udf,
)
from foldwood.llm.tiles import block_nested_loop_join
from foldwood.runtime import checkpoint

# Maximum anchor frequency at which all of its occurrences are included in the reference.
FEW_OCCURRENCES = 64
WORDS_PER_ROUTE = 1_024
SHARD_BYTES = 2**19
BROADCAST_REFERENCE_BYTES = 4 * 2**20
STREAMED_BYTES_PER_TASK = 16 * 2**20

_PASSAGE_KEYS = ["doc", "start"]
_MATCH_SCHEMA = "doc binary, start int, end int"
_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def remove_duplicate_spans(
    docs: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Remove duplicate spans from ``text_col`` and add ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it belongs to
    ``window`` consecutive words that also occur at another position, in the same text or another.
    All occurrences are removed, including the first, so duplicate rows become empty unless they are
    shorter than the window.

    No rows are dropped, and whitespace between retained words is preserved. A text with no duplicate
    spans is unchanged, a fully duplicated one becomes empty, and null stays null with zero words.
    ``docs`` is read three times.
    """
    annotated, result_col = _with_dedup_result(docs, window, text_col)
    with_counts = with_struct_fields(
        annotated, F.col(result_col), ["n_words", "n_removed"]
    )
    return with_counts.withColumn(
        text_col, F.coalesce(F.col(result_col).text, text_col)
    ).drop(result_col)


def deduplicate_substrings(
    docs: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but add no columns and drop rows with every word removed."""
    annotated, result_col = _with_dedup_result(docs, window, text_col)
    filtered = annotated.filter(~F.equal_null(F.col(result_col).text, F.lit("")))
    return filtered.withColumn(
        text_col, F.coalesce(F.col(result_col).text, text_col)
    ).drop(result_col)


def find_duplicate_spans(
    docs: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Return the word spans to remove as ``(doc, start, end)``.

    ``doc`` is the document's ``text_digest``. Spans may overlap.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        text_digest(text_col).alias("doc"), F.col(text_col).alias("text")
    )
    passages = _route_passages(texts.filter(F.isnotnull("text")), window)

    reference_bytes = (
        passages.filter("in_reference").agg(F.sum(F.octet_length("text"))).first()[0]
        or 0
    )
    n_shards = max(
        reference_bytes // SHARD_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    passages = passages.withColumn(
        "bucket", F.pmod(F.xxhash64("route"), F.lit(n_shards))
    )
    reference = passages.filter("in_reference").select("bucket", "text", "copies")
    streamed = passages.select("bucket", "doc", "start", "text")
    match_fn = (
        _match_by_broadcast
        if reference_bytes <= BROADCAST_REFERENCE_BYTES
        else _match_by_shard
    )
    return match_fn(streamed, reference, window)


def _route_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc, start, text, copies, route, in_reference)`` for candidate duplicate passages.

    Each window belongs to at most one passage. A duplicate window occurs at least twice in the
    reference passages for its routing key. The key identifies a chunk of the first text containing
    the anchor, so adjacent windows usually share it and are shuffled as one passage, and the
    reference size per key is bounded.

    Text whose anchor is too frequent for one shard is retried with longer n-grams, which filters out
    the unique text around boilerplate. Anything still too frequent is routed per window.
    """
    runs = find_ngram_anchors(texts, window, window // 3 + 1, join=False)
    runs = _route_by_ngram(runs, ["doc"], F.lit(1))
    with_ranges = left_join_lookup(
        texts, {"doc": F.col("doc")}, checkpoint(_merge_window_ranges(runs, ["doc"]))
    )
    first_pass = with_ranges.filter(F.isnotnull("ranges")).select(
        "doc", F.inline(_extract_passages(F.lit(0), window))
    )
    first_pass = checkpoint(
        first_pass.groupBy(*first_pass.columns).agg(F.count("*").alias("copies"))
    )

    frequent = _select_non_reference_passages(first_pass)
    runs = find_ngram_anchors(frequent, window, window - window // 6)
    second_pass = _resplit_passages(
        frequent, _route_by_ngram(runs, _PASSAGE_KEYS, F.col("copies")), window
    )

    frequent = _select_non_reference_passages(second_pass)
    runs = find_window_anchors(frequent, window, WORDS_PER_ROUTE)
    third_pass = _resplit_passages(frequent, _route_by_window(runs), window)
    return (
        first_pass.unionByName(second_pass)
        .filter("in_reference")
        .unionByName(third_pass)
    )


def _route_by_ngram(runs: DataFrame, keys: list[str], n_copies: Column) -> DataFrame:
    """Keep runs with a repeated anchor. If the anchor is rare, add all of them to the reference."""
    by_anchor = Window.partitionBy("anchor")
    is_rare = ~F.max("common").over(by_anchor) & (
        F.count("*").over(by_anchor) <= FEW_OCCURRENCES
    )
    routed = runs.withColumns(
        {
            "recurs": F.col("common") | (F.sum(n_copies).over(by_anchor) > 1),
            "route": F.when(
                is_rare, F.min(_compute_routing_key(*keys)).over(by_anchor)
            ),
            "in_reference": is_rare,
        }
    )
    return routed.filter("recurs")


def _route_by_window(runs: DataFrame) -> DataFrame:
    """Route repeated windows by 64-bit hash, using two occurrences per hash as the reference."""
    by_anchor = Window.partitionBy("anchor").orderBy("place", "first")
    is_routed_locally = F.col("settled")
    route = F.first("place").over(by_anchor.rowsBetween(Window.unboundedPreceding, 0))
    in_first_two = F.row_number().over(by_anchor) <= 2
    routed = runs.withColumn("place", _compute_routing_key(*_PASSAGE_KEYS)).withColumns(
        {
            "recurs": is_routed_locally
            | (F.sum("copies").over(by_anchor.rowsBetween(-1, 1)) > 1),
            "route": F.when(is_routed_locally, F.col("local_route")).otherwise(route),
            "in_reference": F.when(
                is_routed_locally, F.col("local_reference")
            ).otherwise(in_first_two),
        }
    )
    return routed.filter("recurs")


def _select_non_reference_passages(passages: DataFrame) -> DataFrame:
    return passages.filter("NOT in_reference").select(*_PASSAGE_KEYS, "copies", "text")


def _resplit_passages(passages: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    with_ranges = passages.join(
        _merge_window_ranges(runs, _PASSAGE_KEYS), _PASSAGE_KEYS
    )
    return checkpoint(
        with_ranges.select(
            "doc", "copies", F.inline(_extract_passages(F.col("start"), window))
        )
    )


def _compute_routing_key(*keys: str) -> Column:
    return F.xxhash64(*keys, F.floor(F.col("first") / WORDS_PER_ROUTE))


def _merge_window_ranges(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each text's window ``ranges``, merging adjacent ranges with the same routing."""
    run = F.struct("first", "last", F.hash("route").alias("route"), "in_reference")
    sorted_runs = F.col("each")

    def is_boundary(a: Column, b: Column) -> Column:
        same_routing = (a.route == b.route) & (a.in_reference == b.in_reference)
        same_chunk = F.floor(a.first / WORDS_PER_ROUTE) == F.floor(
            b.first / WORDS_PER_ROUTE
        )
        return ~F.coalesce(
            (a.last + 1 == b.first) & same_routing & same_chunk, F.lit(False)
        )

    start_runs = F.filter(
        sorted_runs, lambda run, i: is_boundary(F.get(sorted_runs, i - 1), run)
    )
    end_runs = F.filter(
        sorted_runs, lambda run, i: is_boundary(run, F.get(sorted_runs, i + 1))
    )
    merged = F.zip_with(
        start_runs, end_runs, lambda first, last: first.withField("last", last.last)
    )
    grouped = runs.groupBy(*keys).agg(F.sort_array(F.collect_set(run)).alias("each"))
    return grouped.select(*keys, merged.alias("ranges"))


def _extract_passages(offset: Column, window: int) -> Column:
    """Extract one passage per entry in ``ranges`` from a ``text`` starting at word ``offset``."""

    def build_passage(words: Column, run: Column) -> Column:
        passage_words = F.slice(words, run.first + 1, run.last - run.first + window)
        return F.struct(
            (offset + run.first).alias("start"),
            F.array_join(passage_words, " ").alias("text"),
            run.route.alias("route"),
            run.in_reference.alias("in_reference"),
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    return bind(
        words,
        lambda words: F.transform("ranges", lambda run: build_passage(words, run)),
    )


def _match_by_broadcast(
    streamed: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    """Build the automata on executors, broadcast them, and match ``streamed`` without a shuffle."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        pickled = cloudpickle.dumps(_build_automaton(shard))
        return pa.table({"bucket": shard["bucket"][:1], "automaton": [pickled]})

    spark = streamed.sparkSession
    shard_indexes = reference.groupBy("bucket").applyInArrow(
        build_shard_index, "bucket bigint, automaton binary"
    )
    broadcast = spark.sparkContext.broadcast(dict(shard_indexes.collect()))
    get_automata = cache_per_worker(
        spark, lambda: {k: pickle.loads(v) for k, v in broadcast.value.items()}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_matches(batch, get_automata().get, window).to_batches()

    return streamed.mapInArrow(match_batches, _MATCH_SCHEMA)


def _match_by_shard(
    streamed: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    """Match a reference too large to broadcast, sending each shard only to tasks that need it."""

    def match_shard(passages: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        return _find_matches(passages, lambda _: automaton, window)

    # Counting occurrences needs the whole shard, so give the reference zero load to prevent splits.
    streamed = streamed.withColumn("load", F.octet_length("text"))
    reference = reference.withColumn("load", F.lit(0))
    return block_nested_loop_join(
        streamed,
        reference,
        match_shard,
        _MATCH_SCHEMA,
        STREAMED_BYTES_PER_TASK,
        F.col("load"),
    )


def _build_automaton(shard: pa.Table) -> RepeatAutomaton:
    text_counts: Counter[bytes] = Counter()
    for text, n in zip(
        shard["text"].cast(pa.binary()).to_pylist(), shard["copies"].to_pylist()
    ):
        text_counts[text] += n
    return RepeatAutomaton((text.split(), n) for text, n in text_counts.items())


def _find_matches(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], RepeatAutomaton],
    window: int,
) -> pa.Table:
    """Return maximal matches of at least ``window`` words as word offsets in their documents."""
    span_cache, matches = {}, []
    texts = passages["text"].cast(pa.binary()).to_pylist()
    for row, (shard, text) in enumerate(zip(passages["bucket"].to_pylist(), texts)):
        if (shard, text) not in span_cache:
            match_lengths = get_automaton(shard).matching_statistics(text.split())
            span_cache[shard, text] = _find_maximal_spans(match_lengths, window)
        matches += [(row, *span) for span in span_cache[shard, text]]

    rows, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    docs = passages["doc"].take(rows)
    offsets = passages["start"].to_numpy()[rows]
    return pa.table({"doc": docs, "start": offsets + starts, "end": offsets + ends})


def _find_maximal_spans(match_lengths: list[int], window: int) -> list[list[int]]:
    """Return match spans of at least ``window`` words, merging overlapping or adjacent ones."""
    spans: list[list[int]] = []
    for end, length in enumerate(match_lengths, 1):
        if length < window:
            continue
        if spans and end - length <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([end - length, end])
    return spans


def _with_dedup_result(
    docs: DataFrame, window: int, text_col: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added result struct column, and the name of that column.

    The struct holds the deduplicated ``text`` (null if unchanged), ``n_words`` and ``n_removed``.
    """
    spans_col = make_temp_column_name()
    result_col = make_temp_column_name()
    spans_by_doc = find_duplicate_spans(docs, window, text_col).groupBy("doc")
    spans_by_doc = checkpoint(
        spans_by_doc.agg(F.collect_list(F.struct("start", "end")).alias(spans_col))
    )
    with_spans = left_join_lookup(docs, {"doc": text_digest(text_col)}, spans_by_doc)
    result_type = "text string, n_words bigint, n_removed bigint"
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, result_type)
    return (
        with_spans.withColumn(result_col, remove_spans_udf(text_col, spans_col)).drop(
            spans_col
        ),
        result_col,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    n_words = np.diff(split_words(texts).bounds)
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros_like(n_words)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            keep_mask = np.ones(n_words[row], bool)
            for span in row_spans:
                keep_mask[span["start"] : span["end"]] = False
            cleaned_texts[row] = _keep_words(texts[row].as_buffer(), keep_mask)
            n_removed[row] = len(keep_mask) - keep_mask.sum()
    fields = [pa.array(cleaned_texts, pa.string()), n_words, n_removed]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])


def _keep_words(text: pa.Buffer, keep_mask: np.ndarray) -> bytes:
    """Return the words selected by ``keep_mask``, keeping the whitespace after all but the last."""
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero(np.diff(_WHITESPACE_MASK[data], prepend=True))[::2]
    return (
        data[starts[0] :][np.repeat(keep_mask, np.diff(starts, append=len(data)))]
        .tobytes()
        .rstrip()
    )
