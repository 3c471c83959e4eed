"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from foldwood.llm.queries import BYTE_VOCABULARY
from foldwood.llm.vocabularies import read_ranks, resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower all size limits so that a small corpus exercises the large-scale code paths."""
    limits = {
        "llm.components.LINKS_PER_FOREST": 8,
        "llm.embedding_dedup.PAIRS_PER_STEP": 200,
        "llm.embedding_dedup.TILE_VALUES": 64 * 60,
        "llm.packing.RUN_TOKENS": 20_000,
        "llm.simhash.BUCKET_FINGERPRINTS": 20,
        "llm.simhash.TILE_FINGERPRINTS": 40,
        "llm.substring_dedup.BROADCAST_REFERENCE_BYTES": -1,
        "llm.substring_dedup.FEW_OCCURRENCES": 2,
        "llm.substring_dedup.SHARD_BYTES": 4_000,
        "llm.substring_dedup.STREAMED_BYTES_PER_TASK": 3_000,
        "llm.substring_dedup.WORDS_PER_ROUTE": 50,
        "llm.texts.CHUNK_BYTES": 20_000,
        "llm.top_k.CANDIDATES_PER_ARRAY": 37,
        "llm.top_k.QUERIES_PER_ARRAY": 3,
        "llm.top_k.QUERY_BLOCK_VALUES": 400,
        "operators.joins.BROADCAST_BYTES": 0,
        "operators.joins.LOOKUP_BUNDLES": 16,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"foldwood.{name}", value)
