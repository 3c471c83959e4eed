"""Loaders for public tokenizer files, which are read once and shipped to tasks with the job."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a tiktoken rank file. Each line has a Base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
