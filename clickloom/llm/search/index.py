"""An inverted index made of small independent segments, with corpus-wide statistics."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, isnotnull, posexplode

from clickloom.llm.common.arrays import (
    to_list_array,
    get_chunk_offsets,
    find_run_offsets,
    count_unique_per_list,
)
from clickloom.llm.common.tasks import (
    Columns,
    eager_shuffle_cleanup,
    map_batches,
    iter_text_chunks,
    sanitize_text,
)
from clickloom.llm.common.words import TokenizedTexts, caseless_alphabet
from clickloom.sources.workspace import checkpoint_df

# Per-segment limits on documents and postings. The postings limit excludes the segment's last document.
SEGMENT_DOCUMENTS, SEGMENT_POSTINGS = 2**14, 2**21

# Documents with at least this many distinct terms count as long and never share a segment with short ones.
LONG_DOCUMENT_TERMS = 640

# Buffer size, in postings, for grouping similar documents before splitting them into segments.
_POSTINGS_IN_MEMORY = 2**23

# Groups of similar documents with at least this many postings get dedicated segments.
_POSTINGS_APART = 2**18

# Coalesce up to this many input partitions per task, so each task has enough similar documents to fill its segments.
_PARTITIONS_PER_TASK = 32

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, "
    "terms array<long>, list_sizes array<short>, postings array<short>, counts array<int>"
)


class Segment(NamedTuple):
    """An index segment: document IDs and lengths, and one posting list per term, in ascending term order.

    Posting lists are stored contiguously. Each posting is a segment-local document index with its term frequency.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    postings: np.ndarray
    counts: np.ndarray


class _Document(NamedTuple):
    doc_id: int
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class InvertedIndex:
    """Index segments (one row per ``Segment``), per-term document frequencies, and total document and word counts."""

    segments: DataFrame
    frequencies: DataFrame
    documents: int
    words: int


def count_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms (hashed case-insensitive alphanumeric runs), their counts and per-text offsets."""
    words = TokenizedTexts(texts, caseless_alphabet(digits=True))
    return count_unique_per_list(words.hashes().view(np.int64), words.bounds)


def build_index(
    docs: DataFrame, segment_documents: int = SEGMENT_DOCUMENTS
) -> InvertedIndex:
    """Index the full ``text`` of every row with an integer ``doc_id``, without shuffling the texts.

    Rows with a null ID or no terms are excluded from the index and its statistics. All other rows are indexed as
    separate documents, including duplicates.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _build_segments(_read_documents(batches), segment_documents):
            yield [
                to_list_array(column, np.array([0, len(column)])) for column in segment
            ]

    texts_df = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), sanitize_text()
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * max(
            1,
            math.ceil(
                texts_df.rdd.getNumPartitions() / (n_cores * _PARTITIONS_PER_TASK)
            ),
        )
        segments_df = checkpoint_df(
            map_batches(texts_df.coalesce(n_tasks), index_partition, _SEGMENT_SCHEMA)
        )
        terms_df = segments_df.select(
            "list_sizes", posexplode("terms").alias("place", "term")
        )
        frequencies_df = terms_df.groupBy("term").agg(
            F.sum(get("list_sizes", col("place"))).alias("documents")
        )
        lengths_df = segments_df.select(explode("lengths").alias("length"))
        n_documents, n_words = lengths_df.agg(count("*"), F.sum("length")).first()
        return InvertedIndex(
            segments_df, checkpoint_df(frequencies_df), n_documents, n_words or 0
        )


def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    """Yield each row of ``InvertedIndex.segments`` as a ``Segment`` of NumPy arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield Segment(
                *(batch[name][row].values.to_numpy() for name in Segment._fields)
            )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
    for chunk in iter_text_chunks(batches):
        terms, counts, offsets = count_terms(chunk["text"].to_pylist())
        for doc_id, (start, end) in zip(chunk["doc_id"].to_pylist(), pairwise(offsets)):
            if end > start:
                yield _Document(
                    doc_id, terms[start:end].copy(), counts[start:end].astype(np.int32)
                )


def _build_segments(
    documents: Iterator[_Document], segment_documents: int
) -> Iterator[Segment]:
    for group in _group_similar_documents(documents):
        group.sort(key=lambda document: -len(document.terms))
        sizes = np.maximum(
            [len(document.terms) for document in group],
            SEGMENT_POSTINGS // segment_documents,
        )
        target_size = math.ceil(sizes.sum() / math.ceil(sizes.sum() / SEGMENT_POSTINGS))
        for start, end in pairwise(get_chunk_offsets(sizes, target_size)):
            yield _invert_documents(group[start:end])


def _group_similar_documents(
    documents: Iterator[_Document],
) -> Iterator[list[_Document]]:
    """Group documents by length class (long or short) and most frequent term, a rough proxy for language.

    This grouping gives tight score bounds. The largest group is flushed whenever the buffer is full; small groups of
    the same length class are merged and flushed together.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    total_buffered = 0

    def pop_largest_group() -> list[_Document]:
        groups = defaultdict(list)
        for (is_long, term), size in buffer_sizes.items():
            groups[is_long, term if size >= _POSTINGS_APART else None].append(
                (is_long, term)
            )
        keys_to_flush = max(
            groups.values(), key=lambda keys: sum(map(buffer_sizes.get, keys))
        )
        for key in keys_to_flush:
            del buffer_sizes[key]
        return [document for key in keys_to_flush for document in buffers.pop(key)]

    for document in documents:
        key = (
            len(document.terms) >= LONG_DOCUMENT_TERMS,
            document.terms[document.counts.argmax()],
        )
        size = len(document.terms) + 32
        buffers[key].append(document)
        buffer_sizes[key], total_buffered = (
            buffer_sizes[key] + size,
            total_buffered + size,
        )
        if total_buffered >= _POSTINGS_IN_MEMORY:
            yield pop_largest_group()
            total_buffered = buffer_sizes.total()
    while buffers:
        yield pop_largest_group()


def _invert_documents(documents: Sequence[_Document]) -> Segment:
    doc_ids, terms, counts = zip(*documents)
    doc_indices = np.arange(len(documents), dtype=np.int16).repeat(
        list(map(len, terms))
    )
    lengths = np.array([term_counts.sum() for term_counts in counts])
    terms, counts = np.concatenate(terms), np.concatenate(counts)
    order = np.argsort(terms, stable=True)
    offsets = find_run_offsets(terms[order])
    return Segment(
        np.array(doc_ids),
        lengths,
        terms[order[offsets[:-1]]],
        np.diff(offsets),
        doc_indices[order],
        counts[order],
    )
