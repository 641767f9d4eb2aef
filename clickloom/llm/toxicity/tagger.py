"""A linear-chain conditional random field (CRF) for tagging toxic words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    find_run_offsets,
)
from clickloom.llm.common.tasks import iter_text_chunks, sanitize_text
from clickloom.llm.common.training import AdaGradWeights, run_training_round
from clickloom.llm.common.words import TokenizedTexts, caseless_alphabet
from clickloom.llm.toxicity.chain import START_TAG, compute_pair_marginals

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Prefixes of these lengths are used as features alongside whole words, to generalize to unseen forms of a stem.
STEM_LENGTHS = (4, 5, 6, 7)

# Prior log odds of the "toxic" tag for a word with no learned weights.
_PRIOR_LOG_ODDS = -7.0

# Minimum marginal for a word to count towards the document score, so noise does not accumulate in long clean texts.
_NOTEWORTHY = 0.05

# Rows of the weight table reserved for transition weights. Hashed features never map to them.
_TRANSITION_ROWS = np.arange(2 * (START_TAG + 1))


@dataclass(frozen=True)
class TaggerSettings:
    """Tagger hyperparameters: ``2 ** feature_bits`` weights, one AdaGrad step per ``step_bytes`` of training text."""

    feature_bits: int = 21
    epochs: int = 3
    step_bytes: int = 2**16
    rate: float = 1.0


def train_tagger(
    examples: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> AdaGradWeights:
    """Train the tagger by maximizing the conditional likelihood of the tags with distributed gradient ascent.

    Each example has a ``text`` and its toxic ``spans``, given as ``start`` and exclusive ``end`` code point offsets.
    Words that overlap a span are labelled toxic, and null spans are treated as empty. With no examples, the
    resulting model tags nothing as toxic.
    """

    def train_partition(
        weights: AdaGradWeights, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk in iter_text_chunks(batches, size=settings.step_bytes):
            words = tokenize_words(chunk["text"].to_pylist())
            if len(words):
                _apply_gradient_step(
                    weights, words, _spans_to_tags(words, chunk["spans"]), settings.rate
                )

    tagger = AdaGradWeights(settings.feature_bits, 1)
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    training_df = examples.select(
        sanitize_text(), examples["spans"].cast(SPANS_SCHEMA)
    ).coalesce(num_partitions)
    for _ in range(settings.epochs):
        run_training_round(tagger, training_df, train_partition)
    return tagger


def tag_texts(
    tagger: AdaGradWeights, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the expected toxic word count, total word count and toxic spans of each text.

    A span is a run of words whose marginal probability of being toxic is at least 0.5. The expected count excludes
    words with very small marginals, but is never less than the text's highest marginal.
    """
    words = tokenize_words(texts)
    toxic_probs = _compute_marginals(
        tagger, words, _get_feature_indices(tagger, words)
    )[:, 1].sum(0)
    expected_counts = reduce_lists(
        np.add, toxic_probs * (toxic_probs >= _NOTEWORTHY), words.bounds
    )
    max_probs = reduce_lists(np.maximum, toxic_probs, words.bounds)
    return (
        np.maximum(expected_counts, max_probs),
        np.diff(words.bounds),
        tags_to_spans(words, toxic_probs >= 0.5),
    )


def tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    """Tokenize texts into case-insensitive runs of letters and digits."""
    return TokenizedTexts(texts, caseless_alphabet(digits=True))


def hash_word_forms(words: TokenizedTexts) -> np.ndarray:
    """Return one row of whole-word hashes and one row per stem length. Words shorter than a stem are hashed whole."""
    return np.stack(
        [
            words.hashes(),
            *(words.hashes(length) + np.uint64(length) for length in STEM_LENGTHS),
        ]
    )


def tags_to_spans(words: TokenizedTexts, is_tagged: np.ndarray) -> pa.ListArray:
    """Return the start and end offsets of each run of tagged words, grouped by text."""
    run_offsets = find_run_offsets(is_tagged, get_parent_indices(words.bounds))
    is_tagged_run = is_tagged[run_offsets[:-1]]
    first_indices = run_offsets[:-1][is_tagged_run]
    last_indices = run_offsets[1:][is_tagged_run] - 1
    starts, ends = words.offsets()
    spans = pa.StructArray.from_arrays(
        [starts[first_indices], ends[last_indices]], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(first_indices, words.bounds))


def _spans_to_tags(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a tag per word: 1 if it overlaps one of its text's spans, otherwise 0."""
    # Pack the text index above the 32 offset bits so that offsets are sorted across all texts.
    span_bases = (
        get_parent_indices(
            lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        )
        << 32
    )
    span_starts, span_ends = (
        span_bases + field.fill_null(0).to_numpy()
        for field in spans.flatten().flatten()
    )
    starts, ends = (
        (get_parent_indices(words.bounds) << 32) + offsets
        for offsets in words.offsets()
    )
    first_indices = np.searchsorted(ends, span_starts, side="right")
    tags = np.zeros(len(words), np.int64)
    tags[
        concat_ranges(
            first_indices,
            np.maximum(np.searchsorted(starts, span_ends) - first_indices, 0),
        )
    ] = 1
    return tags


def _get_sequence_starts(words: TokenizedTexts) -> np.ndarray:
    return words.bounds[:-1][np.diff(words.bounds) > 0]


def _get_feature_indices(tagger: AdaGradWeights, words: TokenizedTexts) -> np.ndarray:
    """Return the weight indices of each word's features: its forms and its bigram with the previous word."""
    forms = hash_word_forms(words)
    prev_hashes = np.roll(forms[0], 1)
    prev_hashes[_get_sequence_starts(words)] = 1
    hashes = np.vstack([forms, prev_hashes * GOLDEN_GAMMA + forms[0]])
    return np.maximum(tagger.rows_of(hashes * GOLDEN_GAMMA), len(_TRANSITION_ROWS))


def _compute_marginals(
    tagger: AdaGradWeights, words: TokenizedTexts, feature_indices: np.ndarray
) -> np.ndarray:
    weights = tagger.values[:, 0]
    return compute_pair_marginals(
        _PRIOR_LOG_ODDS + weights.take(feature_indices).sum(0),
        weights[_TRANSITION_ROWS].reshape(-1, 2),
        _get_sequence_starts(words),
    )


def _apply_gradient_step(
    tagger: AdaGradWeights,
    words: TokenizedTexts,
    tags: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one gradient ascent step. Each feature's gradient is its observed count minus its expected count."""
    feature_indices = _get_feature_indices(tagger, words)
    sequence_starts = _get_sequence_starts(words)
    residuals = -_compute_marginals(tagger, words, feature_indices)
    residuals[np.roll(tags, 1), tags, np.arange(len(tags))] += 1
    emission_grads = residuals[:, 1].sum(0).astype(np.float32)

    # Most words are clearly non-toxic, so their gradients are too small to be worth an update.
    needs_update = np.abs(emission_grads) > 2 * np.exp(_PRIOR_LOG_ODDS)
    tagger.ascend(
        feature_indices[:, needs_update],
        emission_grads[needs_update, None],
        learning_rate,
        damping=0.1,
    )

    start_residuals = residuals[:, :, sequence_starts].sum(2)
    transition_grads = np.vstack(
        [residuals.sum(2) - start_residuals, start_residuals.sum(0)]
    ).astype(np.float32)
    tagger.ascend(
        _TRANSITION_ROWS[None],
        transition_grads.reshape(-1, 1),
        learning_rate / 10,
        damping=1.0,
    )
