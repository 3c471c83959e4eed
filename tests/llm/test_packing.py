"""Tests for sequence packing: token ids against ``tokenizers``, cuts against exhaustive search."""

from __future__ import annotations

import zlib
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwood.llm import packing, queries
from foldwood.llm.subword import SubwordTokenizer
from foldwood.llm.vocabularies import resolve_tokenizer_path


@cache
def tokenizers_of(name: str = queries.PACKING_TOKENIZER):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    return (
        SubwordTokenizer(tokenizer_json),
        lambda t: reference.encode(t, add_special_tokens=False).ids,
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=25)
)
def test_optimal_cuts_minimise_total_cost(candidates):
    positions = np.cumsum([gap for gap, _ in candidates])
    penalties = dict(zip(positions.tolist(), (cost for _, cost in candidates)))
    min_cost = {0: 0}
    for end in penalties:
        feasible_costs = (
            min_cost[start] + 10 - (end - start)
            for start in min_cost
            if end - start <= 10
        )
        min_cost[end] = penalties[end] + min(feasible_costs)

    cuts = packing.find_optimal_cuts(positions, np.array(list(penalties.values())), 10)
    padding = 10 - np.diff(cuts, prepend=0)
    assert cuts[-1] == positions[-1] and padding.min() >= 0
    assert padding.sum() + sum(map(penalties.get, cuts)) == min_cost[positions[-1]]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(" \n\x0b'sAΣ1.́ \x1c😀", max_size=20), min_size=1, max_size=3))
def test_token_ids_match_tokenizers_library(name, texts):
    tokenizer, reference_encode = tokenizers_of(name)
    assert tokenizer(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))
