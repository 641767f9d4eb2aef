"""Corpus token counts and the mapping from tokens to the model's fixed-size output vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.llm.common.counting import iter_partial_counts
from clickloom.llm.common.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    sanitize_text,
)
from clickloom.llm.common.words import TokenizedTexts, spaced_alphabet

# Additive smoothing constant, so that no token has zero probability.
SMOOTHING = 0.5

# The low bits of a token's key are a hash of its prefix, which determines its bucket.
_STEM_LENGTH, _STEM_BITS = 3, 12

_EOS_KEY = np.uint64(0)


def hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per word, with an end-of-sequence (EOS) key after each text, and the per-text offsets."""
    words = TokenizedTexts(texts, spaced_alphabet())
    keys = words.hashes() << _STEM_BITS | words.hashes(_STEM_LENGTH) >> (
        64 - _STEM_BITS
    )
    return np.insert(keys, words.bounds[1:], _EOS_KEY).view(
        np.int64
    ), words.bounds + np.arange(len(words.bounds))


def count_corpus_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys = (
            (None, hash_tokens(chunk["text"].to_pylist())[0])
            for chunk in iter_text_chunks(batches)
        )
        return (partial_counts[1:] for partial_counts in iter_partial_counts(keys))

    partial_counts_df = map_batches(
        docs.select(sanitize_text()), count_partition_tokens, "key long, count long"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The broadcast vocabulary: a hash table of frequent tokens and the mass (smoothed count) of each output.

    Half of the outputs are reserved for the most frequent tokens. The rest are buckets shared by all remaining tokens,
    assigned by prefix hash. Within a bucket, a token's probability is proportional to its smoothed count, and each
    bucket reserves mass for one unseen token.
    """

    keys: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts_df: DataFrame, n_outputs: int, table_bits: int) -> Lexicon:
        """Build a lexicon from token counts. Collects at most ``2 ** table_bits`` tokens and one row per bucket."""
        n_buckets = n_outputs // 2
        bucket = col("key").bitwiseAND(2**_STEM_BITS - 1) % n_buckets
        bucket_stats = (
            counts_df.groupBy(bucket).agg(F.sum("count"), count("*")).toArrow()
        )
        bucket_ids, token_counts, distinct_counts = (
            column.to_numpy() for column in bucket_stats.columns
        )
        masses = np.zeros(n_outputs)
        masses[bucket_ids] = token_counts + SMOOTHING * distinct_counts
        masses[:n_buckets] += SMOOTHING

        # On a slot collision, keep the most frequent token. Counts for all other tokens are looked up with a join.
        keys, frequencies = _get_most_frequent_tokens(counts_df, 2**table_bits)
        retained_indices = np.sort(
            np.unique(_slots(keys, 2**table_bits), return_index=True)[1]
        )
        keys = keys[retained_indices]
        frequencies = frequencies[retained_indices]
        output_ids = _assign_buckets(keys, n_buckets)
        top_slice = slice(min(len(keys), n_outputs - n_buckets))
        np.subtract.at(
            masses, output_ids[top_slice], frequencies[top_slice] + SMOOTHING
        )
        output_ids[top_slice] = n_buckets + np.arange(top_slice.stop)
        masses[output_ids[top_slice]] = frequencies[top_slice] + SMOOTHING

        table = np.zeros((3, 2**table_bits), np.int64)
        table[:, _slots(keys, 2**table_bits)] = keys, frequencies, output_ids
        return cls(*table, masses, int(token_counts.sum()), int(distinct_counts.sum()))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output ID and count. The count is 0 for tokens missing from the hash table."""
        slots = _slots(keys, len(self.keys))
        counts = self.counts.take(slots) * (self.keys.take(slots) == keys)
        return (
            np.where(
                counts,
                self.outputs.take(slots),
                _assign_buckets(keys, len(self.masses) // 2),
            ),
            counts,
        )


def _get_most_frequent_tokens(
    counts_df: DataFrame, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of up to ``max_tokens`` tokens, most frequent first. Ties spanning the limit are dropped."""
    histogram = (
        counts_df.groupBy(col("count").alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    cutoff = (
        histogram["level"]
        .to_numpy()[histogram["count"].to_numpy().cumsum() > max_tokens]
        .max(initial=0)
    )
    top_tokens = counts_df.filter(col("count") > int(cutoff)).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("key", "ascending")])
    return top_tokens["key"].to_numpy(), top_tokens["count"].to_numpy()


def _slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    return keys >> _STEM_BITS & table_size - 1


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys & 2**_STEM_BITS - 1) % n_buckets
