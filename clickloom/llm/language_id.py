"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same size and hash functions and are stored
interleaved, one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of the languages that
contain it. A text is assigned to the language with the most hits, after correcting for each filter's false-positive
rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bit_or, col, desc, get, isnotnull, lit

from clickloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    SYSTEM_MEMORY_POOL,
    to_list_array,
    lengths_to_offsets,
    get_chunk_offsets,
    mix64,
    get_parent_indices,
    reduce_lists,
)
from clickloom.llm.common.counting import iter_partial_counts
from clickloom.llm.common.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.common.words import caseless_alphabet, encode_symbols
from clickloom.sources.workspace import temporary_table

UNDETERMINED = "und"

# Approximate size of the chunks in which words are deduplicated. Larger chunks find more duplicates but use more memory.
_TRAINING_CHUNK_BYTES = 2**22
_SCORING_CHUNK_BYTES = 2**20

# Words are joined into lines of about this many characters for hashing, so the arrays fit in the CPU cache.
_LINE_LENGTH = 2**15

# Lower than the ``iter_partial_counts`` default, to leave memory for the n-gram weights and the words.
_MAX_BUFFERED_NGRAMS = 2**20

# Applied to UTF-8 bytes: lowercases ASCII letters, maps other ASCII to spaces, and leaves non-ASCII unchanged.
_ASCII_TRANSLATION_TABLE = regex.sub(
    rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class FilterSettings:
    """Bloom filter sizing and n-gram selection settings. Each language's filter uses ``2 ** slot_bits`` bits.

    N-grams of the lengths in ``orders`` are extracted from lowercased words, including word boundaries. An n-gram is
    added to a language's filter if its frequency there is at least ``min_share`` times its highest frequency in any
    language, and at least ``min_frequency``. The first threshold stops quotations from eventually adding every n-gram
    to every filter; the second bounds a filter's load. The filters are broadcast, so having more than
    ``max_languages`` labels is an error.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    slot_bits: int = 21
    probes: int = 3
    min_share: float = 0.2
    min_frequency: float = 1e-6
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    The filter for ``languages[i]`` is bit ``i % 8`` of ``planes[i // 8]``, with false-positive rate ``false_rates[i]``.
    """

    settings: FilterSettings
    languages: Sequence[str]
    planes: np.ndarray
    false_rates: np.ndarray

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        N-grams never span words, so each distinct word is looked up once and its counts are summed per text.
        """
        words, word_indices, offsets = _dictionary_encode_words(texts)
        totals = (
            reduce_lists(np.add, counts.astype(np.int64).take(word_indices), offsets)
            for counts in self._tallies(words)
        )
        ngram_counts = np.maximum(next(totals), 1)
        scores = np.empty((len(texts), len(self.languages)))
        for lang_index, (hits, fp_rate) in enumerate(zip(totals, self.false_rates)):
            # Correct for false positives: a filter also matches some n-grams that its language does not contain.
            scores[:, lang_index] = np.clip(
                (hits / ngram_counts - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1
            )
        return scores

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and score. Ties go to the language with more training text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = [_LETTER_PATTERN.search(text) is not None for text in texts]
        labels = [
            self.languages[best] if is_valid else UNDETERMINED
            for best, is_valid in zip(scores.argmax(1), has_letter)
        ]
        return labels, scores.max(1) * has_letter

    def _tallies(self, words: pa.Array) -> np.ndarray:
        """Return per-word counts: one row of n-gram totals, followed by one row of filter hits per language."""
        max_count = len(self.settings.orders) * (
            int(pc.binary_length(words).to_numpy().max(initial=0)) + 1
        )
        counts = np.empty(
            (1 + len(self.languages), len(words)), np.min_scalar_type(max_count)
        )
        for word_slice, symbols, offsets in _lines(words):
            for row, mask in zip(counts, self._found(symbols), strict=True):
                row[word_slice] = np.add.reduceat(
                    mask.sum(0, row.dtype), offsets[:-1], dtype=row.dtype
                )
        return counts

    def _found(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield masks indexed by order and position: first the n-gram starts, then each language's filter hits."""
        start_masks, lang_masks = [], []
        for hashes, is_ngram in _hash_ngrams(symbols, self.settings.orders):
            slot_values = (
                self.planes.take(slot, axis=1) for slot in _slots(hashes, self.settings)
            )
            start_masks.append(is_ngram)
            lang_masks.append(is_ngram * reduce(np.bitwise_and, slot_values))
        yield np.array(start_masks)
        for lang_index in range(len(self.languages)):
            plane, bit = divmod(lang_index, 8)
            yield np.array([mask[plane] & (1 << bit) for mask in lang_masks], bool)


def train_language_filters(
    labelled_docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Train one Bloom filter per ``lang`` value from n-gram counts over the full text of all labelled rows.

    Rows are not deduplicated. Labels whose texts contain no letters are skipped.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Consecutive partial counts share most of their n-grams, so aggregate them again before passing them to Spark.
        partial_counts = iter_partial_counts(
            _iter_weighted_ngrams(batches, settings.orders), _MAX_BUFFERED_NGRAMS
        )
        for language, ngrams, counts in iter_partial_counts(
            partial_counts, _MAX_BUFFERED_NGRAMS // 2
        ):
            yield pa.repeat(language, len(ngrams)), ngrams, counts

    training_df = labelled_docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitize_text()
    )
    partial_counts_df = map_batches(
        training_df, count_ngrams, "lang string, gram long, n long"
    )
    with temporary_table(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    ) as counts_df:
        totals_df = (
            counts_df.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        lang_totals = dict(totals_df.take(settings.max_languages + 1))
        if len(lang_totals) > settings.max_languages:
            raise ValueError(
                f"there are more than max_languages={settings.max_languages} labels"
            )
        planes = _build_bit_planes(counts_df, lang_totals, settings)
    set_bit_counts = [
        np.count_nonzero(planes[i // 8] & (1 << i % 8)) for i in range(len(lang_totals))
    ]
    return LanguageFilters(
        settings,
        list(lang_totals),
        planes,
        (np.array(set_bit_counts) / planes.shape[1]) ** settings.probes,
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction of a document's n-grams found in the predicted language.

    Only ``text`` is read. Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
    learned. Ties go to the language with more training text. Duplicate rows are scored independently, and existing
    columns with the output names are overwritten. No shuffle is required.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, lang_score double"
    # Each word needs one count per language, so use smaller chunks when there are many languages.
    chunk_bytes = _SCORING_CHUNK_BYTES // (1 + len(filters.languages) // 128)
    return with_computed_columns(
        docs,
        [sanitize_text()],
        lambda texts: broadcast_filters.value.predict(texts),
        schema,
        chunk_bytes,
    )


def _iter_weighted_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield tuples of language, n-gram hashes and n-gram weights.

    N-grams never span words, so words are counted first and each n-gram is weighted by its word's count.
    """
    for chunk in iter_text_chunks(batches, size=_TRAINING_CHUNK_BYTES):
        for language, rows in groupby(
            chunk.sort_by("lang").to_pylist(), lambda row: row["lang"]
        ):
            words, word_counts = _count_words(row["text"] for row in rows)
            for word_slice, symbols, offsets in _lines(words):
                weights = word_counts[word_slice].take(get_parent_indices(offsets))
                for hashes, is_ngram in _hash_ngrams(symbols, orders):
                    starts = np.flatnonzero(is_ngram)
                    yield language, hashes.take(starts), weights.take(starts)


def _build_bit_planes(
    counts_df: DataFrame, lang_totals: dict[str, int], settings: FilterSettings
) -> np.ndarray:
    """Build the bit planes from each language's n-grams. Collects at most one 64-bit word per eight slots of a plane."""
    planes = np.zeros(((len(lang_totals) + 7) // 8, 2**settings.slot_bits), np.uint8)
    if not lang_totals:
        return planes
    lang_index = array_position(lit(list(lang_totals)), col("lang")).cast("int") - 1
    frequency = col("n") / get(
        lit([float(total) for total in lang_totals.values()]), lang_index
    )
    ngrams_df = counts_df.select(
        lang_index.alias("number"), "gram", frequency.alias("frequency")
    )
    threshold = settings.min_share * F.max("frequency").over(Window.partitionBy("gram"))
    ngrams_df = ngrams_df.filter(col("frequency") >= settings.min_frequency).withColumn(
        "needed", threshold
    )

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            plane, bit = np.divmod(batch["number"].to_numpy().astype(np.int64), 8)
            for slot in _slots(batch["gram"].to_numpy().view(np.uint64), settings):
                yield ((plane << settings.slot_bits) + slot) // 8, 1 << (
                    slot % 8 * 8 + bit
                )

    bitmasks_df = map_batches(
        ngrams_df.filter("frequency >= needed").select("number", "gram"),
        compute_bitmasks,
        "word long, bits long",
    )
    merged = bitmasks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    planes.reshape(-1).view("<i8")[merged["word"].to_numpy()] = merged[
        "bits"
    ].to_numpy()
    return planes


def _split_words(texts: Iterable[str]) -> pa.ListArray:
    """Split each text into words. Handles ASCII separators and case only; the alphabet in ``_lines`` handles the rest."""
    normalized = (
        text.encode(errors="replace").translate(_ASCII_TRANSLATION_TABLE)
        for text in texts
    )
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.string(), memory_pool=SYSTEM_MEMORY_POOL),
        memory_pool=SYSTEM_MEMORY_POOL,
    )


def _count_words(texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and their counts."""
    words, counts = pc.value_counts(
        _split_words(texts).flatten(), memory_pool=SYSTEM_MEMORY_POOL
    ).flatten()
    return words, counts.to_numpy().astype(np.int32)


def _dictionary_encode_words(
    texts: Iterable[str],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word dictionary, the dictionary index of each occurrence, and per-text offsets into the indices."""
    words = _split_words(texts)
    encoded = pc.dictionary_encode(words.flatten(), memory_pool=SYSTEM_MEMORY_POOL)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(words.value_lengths().to_numpy()),
    )


def _lines(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Join words into lines and yield each line's word slice, symbols and word offsets. A separator precedes each word."""
    lengths = pc.utf8_length(words).to_numpy() + 1
    for start, end in pairwise(get_chunk_offsets(lengths, _LINE_LENGTH)):
        line = pc.binary_join(
            to_list_array(words, np.array([start, end])),
            " ",
            memory_pool=SYSTEM_MEMORY_POOL,
        )
        symbols, _ = encode_symbols(line.to_pylist(), caseless_alphabet(digits=False))
        yield slice(start, end), symbols, lengths_to_offsets(lengths[start:end])


def _hash_ngrams(
    symbols: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash of the window starting at each position and a mask of valid n-grams.

    An n-gram may contain a separator only as its first or last symbol.
    """
    n_symbols = len(symbols)
    padded = np.append(symbols, np.zeros(max(orders), symbols.dtype))
    is_letter = padded != 0
    symbol_hashes = mix64(padded + 1)
    hashes = symbol_hashes[:n_symbols]
    within_word = np.ones(n_symbols, bool)
    has_letter = is_letter[:n_symbols]
    for offset in range(max(orders)):
        if offset > 0:
            hashes = hashes * GOLDEN_GAMMA + symbol_hashes[offset:][:n_symbols]
            has_letter = has_letter | is_letter[offset:][:n_symbols]
        if offset > 1:
            within_word &= is_letter[offset - 1 :][:n_symbols]
        if offset + 1 in orders:
            yield hashes, within_word & has_letter


def _slots(hashes: np.ndarray, settings: FilterSettings) -> Iterator[np.ndarray]:
    """Yield the Bloom filter slot of each hash, one array per probe."""
    for _ in range(settings.probes):
        hashes = hashes * GOLDEN_GAMMA
        yield (hashes >> (64 - settings.slot_bits)).view(np.int64)
