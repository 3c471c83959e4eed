"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams and per-language lexicon
membership. Learned transition weights smooth predictions across neighbouring words, segmenting
mixed-language texts into monolingual spans. Inference is map-only and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import hash_to_uniform
from foldwood.llm.columns import with_struct_fields
from foldwood.llm.crf import forward_backward
from foldwood.llm.fitting import minimise
from foldwood.llm.texts import (
    WORD_PATTERN,
    sizes_to_offsets,
    to_list_array,
    offsets_to_group_ids,
    ranges,
    mix64,
    split_words,
    make_text_udf,
)
from foldwood.runtime import create_local_dataframe

UNDETERMINED = "und"
HASHED_FEATURES = 2**17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_MIN_COUNT = 3
CHAIN_WORDS = 256
CELLS_PER_PASS = 1_000_000
MEAN_TRAINING_RUN = 24
RIDGE_PENALTY = 1.0
TRAINING_STEPS = 30

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"


class _Tokens(NamedTuple):
    """Dictionary-encoded words containing letters, with word positions and document offsets."""

    spellings: pa.Array
    codes: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with ``weights[language, feature]``, ``transitions[from, to]`` and a word lexicon."""

    languages: list[str]
    lexicon: pa.Array
    listed_under: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(word, feature)`` indices for hashed affixes, n-grams and lexicon matches."""
        lexicon_idx = pc.fill_null(
            pc.index_in(vocab, value_set=self.lexicon), -1
        ).to_numpy()
        known_word_ids = np.flatnonzero(lexicon_idx >= 0)
        match_idx, lang_ids = np.nonzero(self.listed_under[lexicon_idx[known_word_ids]])
        word_ids, feature_ids = _extract_spelling_features(vocab)
        return np.append(word_ids, known_word_ids[match_idx]), np.append(
            feature_ids, HASHED_FEATURES + lang_ids
        )


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = 2_000,
    sample_words: int = 60,
    sample_languages: int = 200,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a language identification model on monolingual documents, skipping null labels and texts.

    Training samples at most ``sample_docs`` distinct texts, stratified equally across the
    ``sample_languages`` most frequent languages, and takes up to ``sample_words`` words from a
    pseudorandom offset in each. Runs of words are shuffled into synthetic code-switched sequences
    to learn the transition weights.
    """
    labelled_df = docs.select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    sample = _sample(labelled_df, sample_docs, sample_words, sample_languages, seed)

    languages, doc_labels = np.unique(
        np.array(sample["lang"], object), return_inverse=True
    )
    tokens = _tokenize(sample["text"].combine_chunks())
    labels = doc_labels[offsets_to_group_ids(tokens.bounds)]
    counts = np.zeros((len(tokens.spellings), len(languages)), np.int32)
    np.add.at(counts, (tokens.codes, labels), 1)
    is_frequent = counts >= LEXICON_MIN_COUNT
    in_lexicon = is_frequent.any(axis=1)

    model = LanguageModel(
        languages.tolist(),
        tokens.spellings.filter(in_lexicon),
        is_frequent[in_lexicon],
        np.zeros((len(languages), HASHED_FEATURES + len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if not len(labels):
        return model
    permutation = _shuffle_word_runs(labels, np.random.default_rng(seed))
    return _train_crf(
        model, tokens.spellings, tokens.codes[permutation], labels[permutation]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` (``(lang, start, end)`` in word offsets).

    Words containing a letter are labelled in chains of up to ``CHAIN_WORDS``. The prediction is the
    language with the highest mean probability over those words, with ties broken alphabetically,
    and the score is that mean. Null texts and texts without letters get ``und``, a score of 0 and
    no spans, as do all texts if the model has no languages. Rows are scored independently,
    including duplicates.
    """
    identify_udf = make_text_udf(
        docs.sparkSession, lambda texts: _identify_batch(texts, model), _RESULT_SCHEMA
    )
    return with_struct_fields(
        docs, identify_udf(text_col), ["lang_pred", "score", "lang_spans"]
    )


def _sample(
    docs: DataFrame, n_docs: int, n_words: int, n_languages: int, seed: int
) -> pa.Table:
    lang_counts = docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n_texts")
    )
    lang_counts = (
        lang_counts.orderBy(F.desc("n_texts"), "lang").limit(n_languages).collect()
    )
    rates = [(row.lang, n_docs / len(lang_counts) / row.n_texts) for row in lang_counts]
    rates = F.broadcast(
        create_local_dataframe(docs.sparkSession, rates, "lang string, rate double")
    )
    sampled_df = docs.join(rates, "lang").filter(
        hash_to_uniform(["text"], seed) < F.col("rate")
    )

    words_df = sampled_df.select(
        "lang", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    )
    start = F.pmod(
        F.xxhash64("words"), F.greatest(F.size("words") - n_words + 1, F.lit(1))
    )
    excerpt = F.array_join(F.slice("words", start.cast("int") + 1, n_words), " ")
    excerpts_df = words_df.select("lang", excerpt.alias("text")).distinct()
    return excerpts_df.orderBy(F.xxhash64("text"), "lang").limit(n_docs).toArrow()


def _shuffle_word_runs(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation that shuffles words in monolingual blocks of random length."""
    is_run_start = rng.random(len(labels)) < 1 / MEAN_TRAINING_RUN
    is_run_start |= np.diff(labels, prepend=-1) != 0
    return np.argsort(
        rng.permutation(is_run_start.sum())[is_run_start.cumsum() - 1], kind="stable"
    )


def _train_crf(
    model: LanguageModel, vocab: pa.Array, token_ids: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Fit the CRF by maximising the L2-regularised log-likelihood of the labelled chains."""
    word_ids, feature_ids = model.features(vocab)
    active_features, feature_ids = np.unique(feature_ids, return_inverse=True)
    n_langs = len(model.languages)
    positions = np.arange(len(labels))
    chain_offsets = _split_into_chains(np.array([0, len(labels)]))
    transition_idx = np.setdiff1d(positions, chain_offsets)
    observed = np.bincount(
        labels[transition_idx - 1] * n_langs + labels[transition_idx],
        minlength=n_langs * n_langs,
    ).reshape(n_langs, n_langs)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.hsplit(params.reshape(n_langs, -1), [n_langs])
        scores = _scatter_add(weights, feature_ids, word_ids, len(vocab))[:, token_ids]
        residuals, expected, log_partition = forward_backward(
            scores, chain_offsets, transitions
        )
        loss = (
            log_partition
            - scores[labels, positions].sum()
            - (observed * transitions).sum()
        )
        residuals[labels, positions] -= 1
        word_grad = _scatter_add(residuals, positions, token_ids, len(vocab))
        gradient = np.hstack(
            [
                expected - observed,
                _scatter_add(word_grad, word_ids, feature_ids, len(active_features)),
            ]
        )
        return (
            loss + RIDGE_PENALTY * (params**2).sum() / 2,
            gradient.ravel() + RIDGE_PENALTY * params,
        )

    fitted_params = minimise(
        objective, np.zeros(n_langs * (n_langs + len(active_features))), TRAINING_STEPS
    ).reshape(n_langs, -1)
    weights = model.weights.copy()
    weights[:, active_features] = fitted_params[:, n_langs:]
    return replace(model, weights=weights, transitions=fitted_params[:, :n_langs])


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    tokens = _tokenize(texts if model.languages else pa.repeat("", len(texts)))
    doc_idx = offsets_to_group_ids(tokens.bounds)
    n_words = np.diff(tokens.bounds)
    prob_sums = np.zeros((len(model.languages) + 1, len(texts)))
    labels = np.zeros(len(doc_idx), np.int64)

    chain_offsets = _split_into_chains(tokens.bounds)
    chains_per_pass = CELLS_PER_PASS // (CHAIN_WORDS * len(prob_sums)) + 1
    for first in range(0, len(chain_offsets) - 1, chains_per_pass):
        batch_offsets = chain_offsets[first : first + chains_per_pass + 1]
        token_slice = slice(batch_offsets[0], batch_offsets[-1])
        encoded = pa.array(tokens.codes[token_slice]).dictionary_encode()
        word_ids, feature_ids = model.features(
            tokens.spellings.take(encoded.dictionary)
        )
        scores = _scatter_add(
            model.weights, feature_ids, word_ids, len(encoded.dictionary)
        )
        scores = scores.take(encoded.indices.to_numpy(), axis=1)
        marginals = forward_backward(
            scores, batch_offsets - batch_offsets[0], model.transitions
        ).marginals
        labels[token_slice] = marginals.argmax(axis=0)
        prob_sums[:-1] += _scatter_add(
            marginals, slice(None), doc_idx[token_slice], len(texts)
        )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    predictions = np.where(n_words > 0, prob_sums.argmax(axis=0), len(model.languages))
    score = np.minimum(prob_sums.max(axis=0) / np.maximum(n_words, 1), 1.0)
    span_offsets = np.flatnonzero(
        np.diff(doc_idx * len(lang_names) + labels, prepend=-1, append=-1)
    )
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    fields = [
        lang_names.take(labels[first]),
        tokens.positions[first],
        tokens.positions[last] + 1,
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    spans = to_list_array(spans, np.searchsorted(first, tokens.bounds))
    return pa.StructArray.from_arrays(
        [lang_names.take(predictions), score, spans],
        ["lang_pred", "score", "lang_spans"],
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    letters_only = pc.replace_substring_regex(encoded.dictionary, r"\PL+", "")
    normalised = pc.utf8_lower(letters_only).dictionary_encode()
    token_ids = normalised.indices.to_numpy()[encoded.indices.to_numpy()]
    has_letters = (pc.binary_length(normalised.dictionary).to_numpy() > 0)[token_ids]
    positions = (np.arange(len(token_ids)) - words.bounds[words.owners]).astype(
        np.int32
    )
    return _Tokens(
        normalised.dictionary,
        token_ids[has_letters],
        positions[has_letters],
        sizes_to_offsets(has_letters)[words.bounds],
    )


def _extract_spelling_features(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    concatenated = "".join(vocab.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    offsets = sizes_to_offsets(pc.utf8_length(vocab).to_numpy())
    char_to_word = offsets_to_group_ids(offsets)
    remaining_chars = offsets[1:][char_to_word] - np.arange(len(code_points))

    word_ids = []
    hashes = []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - size))
        eligible_ids = np.flatnonzero(np.diff(offsets) >= size)
        # Use different bit ranges of one hash for the prefix, suffix and n-gram features.
        word_ids += [eligible_ids, eligible_ids]
        hashes += [
            ngram_hashes[offsets[eligible_ids]] >> 20,
            ngram_hashes[offsets[eligible_ids + 1] - size] >> 40,
        ]
        if size <= MAX_NGRAM_LENGTH:
            word_ids.append(char_to_word[remaining_chars >= size])
            hashes.append(ngram_hashes[remaining_chars >= size])
    feature_ids = np.concatenate(hashes) & np.uint64(HASHED_FEATURES - 1)
    return np.concatenate(word_ids), feature_ids.view(np.int64)


def _split_into_chains(doc_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split each document into chains of at most ``CHAIN_WORDS`` words."""
    n_chains = -(-np.diff(doc_offsets) // CHAIN_WORDS)
    starts = np.repeat(doc_offsets[:-1], n_chains) + CHAIN_WORDS * ranges(
        0 * n_chains, n_chains
    )
    return np.append(starts, doc_offsets[-1])


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray | slice, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """For each row, sum the entries at ``sources`` into the output columns ``targets``."""
    return np.stack([np.bincount(targets, row[sources], n_targets) for row in matrix])
