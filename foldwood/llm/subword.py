"""Batch text encoding with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foldwood.llm.texts import (
    StringCache,
    sizes_to_offsets,
    concat_lists,
    to_list_array,
    split_words,
)

WORD_BATCH_SIZE = 256
SENTENCE_TERMINATORS = (".", "!", "?", "…", "。", "！", "？", "\n")
CLOSING_PUNCTUATION = "\"')]»”’ "

# Normalisers whose output for a word does not depend on text beyond the surrounding whitespace.
_LOCAL_NORMALISERS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PROBE_TEXT = " One  two\tthree's\n\n4 56 , .\r\nÜber\x0b(x)\x0cend "


class SubwordTokenizer:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        can_encode_by_word = (
            _is_local_normaliser(config["normalizer"]) and self._drops_white_space()
        )
        self._memo = StringCache(self._encode_words) if can_encode_by_word else None

        word_suffix = config["model"].get("end_of_word_suffix") or ""
        token_ids = range(self._tokenizer.get_vocab_size())
        tokens = (
            self._tokenizer.decode([token_id]).removesuffix(word_suffix)
            for token_id in token_ids
        )
        is_terminator = [
            token.rstrip(CLOSING_PUNCTUATION).endswith(SENTENCE_TERMINATORS)
            for token in tokens
        ]
        self._ends_sentence = np.array([*is_terminator, False])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._memo is None:
            return pa.array(map(self._encode, texts.to_pylist()), pa.list_(pa.int32()))
        words = split_words(texts)
        return concat_lists(self._memo(words.values), words.bounds)

    def ends_sentence(self, token_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that end with a sentence or line terminator."""
        return self._ends_sentence.take(token_ids, mode="clip")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _drops_white_space(self) -> bool:
        return self._encode(_PROBE_TEXT) == [
            i for word in _PROBE_TEXT.split() for i in self._encode(word)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        token_counts = np.zeros(len(strings), np.int64)
        for start in range(0, len(strings), WORD_BATCH_SIZE):
            batch = strings[start : start + WORD_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            np.add.at(token_counts, start + np.array(encoding.word_ids, np.int64), 1)
        return to_list_array(
            np.array(token_ids, np.int32), sizes_to_offsets(token_counts)
        )


def _is_local_normaliser(normaliser: dict | None) -> bool:
    if normaliser is None or normaliser == _COLLAPSE_WHITESPACE:
        return True
    if normaliser["type"] == "Sequence":
        return all(map(_is_local_normaliser, normaliser["normalizers"]))
    return normaliser["type"] in _LOCAL_NORMALISERS
