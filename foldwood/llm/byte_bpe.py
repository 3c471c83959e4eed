"""Byte-level BPE encoding and decoding, as narrow transformations with no shuffle.

Pre-tokens already in the vocabulary are looked up with a minimal perfect hash. All others are
merged from their bytes, using a doubly linked list of segments and a heap of candidate merges.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.llm.columns import with_struct_fields
from foldwood.llm.perfect_hash import PerfectHash
from foldwood.llm.texts import (
    StringCache,
    concat_lists,
    limit_arrow_batches,
    cache_per_worker,
    make_text_udf,
)
from foldwood.llm.vocabularies import SPLIT_PATTERN

_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding each ``pattern`` match with ``ranks``, without special tokens.

    Null or empty text yields no ids. Ties between merges go to the leftmost. Every row, including
    duplicates, is encoded independently and in full; a pre-token of n bytes costs O(n log n).
    """
    get_encoder = _make_encoder_getter(docs, ranks, pattern)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: get_encoder()(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_col))


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the token bytes, which may be invalid UTF-8 if a sequence was truncated.

    The result is null if the list is null, or contains a null id or an id missing from ``ranks``.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn(
        "decoded", F.arrow_udf(_make_decoder(ranks), "binary")(ids_col)
    )


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    get_encoder = _make_encoder_getter(docs, ranks, pattern)
    decode_batch = _make_decoder(ranks)
    field_names = ["token_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        return pa.StructArray.from_arrays([ids, decode_batch(ids)], field_names)

    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, round_trip_udf(text_col), field_names)


def _make_encoder_getter(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[], Encoder]:
    missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
    if missing:
        raise ValueError(
            f"a byte-level vocabulary needs every single byte, but lacks {missing}"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must have no capturing groups")
    return cache_per_worker(docs.sparkSession, lambda: Encoder(ranks, pattern))


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )
    unknown_id = len(tokens) - 1

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.values, unknown_id).to_numpy()
        pieces = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, pieces), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode_batch


class Encoder:
    """Encodes chunks of texts, looking up each distinct pre-token once."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._ids = list(ranks.values())
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._pattern = regex.compile(pattern)
        self._memo = StringCache(self._encode_pre_tokens)
        unknown_chars = _find_chars_unknown_to_tiktoken()
        self._any_newest = f"[{_PLACEHOLDER_SYMBOL}{unknown_chars}]"
        self._as_symbols = dict.fromkeys(map(ord, unknown_chars), _PLACEHOLDER_SYMBOL)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        has_unknown_chars = pc.match_substring_regex(
            texts, self._any_newest
        ).to_pylist()
        matches = list(map(self._split, texts.to_pylist(), has_unknown_chars))
        pre_tokens = pa.array(matches, pa.list_(pa.string()))
        return concat_lists(
            self._memo(pre_tokens.values), pre_tokens.offsets.to_numpy()
        )

    def _split(self, text: str, has_unknown_chars: bool) -> list[str]:
        if not has_unknown_chars:
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._as_symbols))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        pieces = pre_tokens.cast(pa.binary())
        vocab_indices = self._whole_tokens.find(pieces).tolist()
        encoded = [
            [self._ids[index]] if index >= 0 else merge_bytes(piece, self._ranks)
            for piece, index in zip(
                pieces.to_numpy(zero_copy_only=False), vocab_indices
            )
        ]
        return pa.array(encoded, pa.list_(pa.int32()))


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` as token ids by repeatedly merging the lowest-ranked adjacent segments.

    A segment is identified by its start offset. The heap holds ``(rank, start, middle, end)`` for
    each mergeable pair. Stale entries, whose segments have since changed, are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start > 0 and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _find_chars_unknown_to_tiktoken() -> str:
    """Return letters and digits too new for tiktoken's Unicode tables, so treated as symbols."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = r"[\p{L}\p{N}]"
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letters = "".join(regex.findall(f"{pattern}+", all_chars))
    return "".join(
        sorted(set(letters) - set(encoding.decode(encoding.encode_ordinary(letters))))
    )
