"""Tests for the substring deduplication suffix automaton against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from foldwood.llm.suffix_automaton import RepeatAutomaton


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_brute_force(passages, query):
    def count_occurrences(substring: str) -> int:
        return sum(
            n
            for text, n in passages
            for i in range(len(text))
            if text.startswith(substring, i)
        )

    expected = [
        max(
            (end - i for i in range(end) if count_occurrences(query[i:end]) > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert RepeatAutomaton(passages).matching_statistics(query) == expected
