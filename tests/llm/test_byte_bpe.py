"""Tests for byte-level BPE encoding and decoding, with tiktoken as the reference encoder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwood.llm import byte_bpe
from foldwood.llm.perfect_hash import PerfectHash
from foldwood.llm.texts import StringCache, hash_strings
from foldwood.llm.vocabularies import SPLIT_PATTERN
from foldwood.runtime import create_local_dataframe
from tests.llm.brute_force import sha256


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def both(ranks):
    return byte_bpe.Encoder(ranks, SPLIT_PATTERN), build_tiktoken_encoding(ranks)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(" \n\t'sdal1.é\x1c\x85漢😀", max_size=30), min_size=1, max_size=4)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(both, texts):
    encoder, reference = both
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_splitting_matches_tiktoken_across_code_points(both):
    encoder, reference = both
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_perfect_hash_is_minimal_and_collision_free(ranks):
    keys = pa.array(list(ranks), pa.binary())
    table = PerfectHash(keys)
    assert sorted(table.slots(hash_strings(keys))) == list(range(len(keys)))
    assert np.array_equal(table.find(keys), np.arange(len(keys)))
    assert table.find(pa.array([b"", b"no such token"])).tolist() == [-1, -1]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array([b"twice", b"twice"]))


def test_cache_eviction_retains_frequent_keys_and_preserves_results():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    cache = StringCache(compute_lengths, capacity=4)
    for size in range(1, 20):
        assert cache(pa.array(["often", "x" * size, "often"])).to_pylist() == [
            5,
            size,
            5,
        ]
    assert cache_misses.count("often") == 1


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    token_ids = [
        [ranks[b"a"], ranks[b"\xc3"]],
        [],
        None,
        [None],
        [-1],
        [len(ranks)],
        [10**9],
    ]
    decoded_df = byte_bpe.decode(
        create_local_dataframe(spark, zip(token_ids), "token_ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"a\xc3", b"", *[None] * 5]
