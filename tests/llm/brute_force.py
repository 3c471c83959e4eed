"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import xxhash

Rules = dict[str, tuple[str, Callable[[re.Match], bool]]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(ids: list, adjacency: np.ndarray) -> list:
    """Return the minimum non-null id in each node's component. ``adjacency`` must be symmetric."""
    component_ids = {}
    for node in range(len(ids)):
        if node not in component_ids:
            visited, stack = {node}, [node]
            while stack:
                unvisited = (
                    set(np.flatnonzero(adjacency[stack.pop()]).tolist()) - visited
                )
                visited |= unvisited
                stack += unvisited
            min_id = min((ids[i] for i in visited if ids[i] is not None), default=None)
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[node] for node in range(len(ids))]


def hamming_adjacency(hashes: list[int], max_distance: int) -> np.ndarray:
    hashes = np.array(hashes, np.uint64)
    return np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_adjacency(vectors: list, threshold: float) -> np.ndarray:
    matrix = np.zeros((len(vectors), max((len(v or []) for v in vectors), default=0)))
    for row, vector in zip(matrix, vectors):
        if is_finite(vector) and any(vector):
            row[: len(vector)] = vector / np.linalg.norm(vector)
    return (matrix @ matrix.T >= threshold) & ~np.eye(len(vectors), dtype=bool)


def remove_duplicate_spans(texts: list[str | None], window: int) -> list[list[str]]:
    doc_words = [tuple(split_words(text)) for text in texts]
    ngram_counts = Counter(
        w[i : i + window] for w in doc_words for i in range(len(w) - window + 1)
    )
    deduplicated = []
    for words in doc_words:
        starts = (
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        )
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def find_rule_spans(text: str | None, rules: Rules) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarise_spans(doc_id: int | None, text: str | None, rules: Rules) -> tuple:
    """Return the document id, the span count for each rule, and a SHA-256 digest of all spans."""
    spans = find_rule_spans(text, rules)
    counts = Counter(kind for kind, _, _ in spans)
    serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
    return doc_id, *(counts[kind] for kind in rules), sha256(serialised_spans)
