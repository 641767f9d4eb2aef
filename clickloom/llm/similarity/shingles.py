"""Convert documents to sets of hashed word shingles, and filter a corpus down to the sets that could have a match.

Shingles are globally ordered by their 64-bit hashes. To count how many sets contain each shingle, the hash space is
range-partitioned so that each partition fits in one task. Most shingles occur in only one set, and a set with too many
unique shingles cannot match any other. Postings are shuffled as packed arrays, since one row per posting would take
four times the space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from clickloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    lookup_sorted,
    concat_ranges,
    find_run_offsets,
    count_unique_per_list,
)
from clickloom.llm.common.counting import iter_partial_counts
from clickloom.llm.common.tasks import (
    Columns,
    arrow_layout,
    to_record_batch,
    map_batches,
    iter_text_chunks,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.common.words import TokenizedTexts, spaced_alphabet
from clickloom.sources.workspace import ScratchSpace

# Target number of postings per partition, and the number a reader task buffers before emitting them.
POSTINGS_PER_TASK = 2**21
_POSTINGS_AT_ONCE = 2**20

# Number of 64-bit words in a set's sketch. Each bit is the parity of the set's shingle count in one hash bucket.
SKETCH_WORDS = 16

# A shingle is hot if its counts, summed over the tasks where it repeats, reach HOT_COUNT. The _MAX_HOT most frequent
# ones are counted up front.
HOT_COUNT, _MAX_HOT = 256, 2**18

# A set id consists of a 96-bit digest and the set's size.
_SET_ID_DTYPE = np.dtype([("place", "<u4"), ("digest", "<u8"), ("size", "<u4")])
_PACKED_POSTINGS_SCHEMA = (
    "part int, set_ids binary, lengths binary, grams binary, commonness binary"
)
_CANDIDATE_SET_SCHEMA = "set_id binary, size long, alone long, segments array<array<long>>, probes array<long>, sketch array<long>"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    Two sets of ``width``-word shingles match if their similarity is at least ``threshold``, read as an exact decimal.
    Overlaps are computed in ``fragments`` equal hash ranges. Shingles are counted in ``turns`` passes. Each pass
    scans all texts but keeps only its share of the postings (9 to 25 bytes each) on disk.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8
    turns: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and min(self.width, self.fragments, self.turns) >= 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and width, fragments and turns at least 1"
            )

    @property
    def similarity(self) -> Fraction:
        """The threshold as a fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def suffices[T](self, overlap: T, summed_sizes: T) -> T:
        """Return whether the overlap meets the Jaccard threshold. Accepts NumPy arrays or Spark columns."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return overlap * (numerator + denominator) >= summed_sizes * numerator


@dataclass(frozen=True)
class _Postings:
    """Columnar postings: set ``set_ids[holders[i]]`` contains shingle ``grams[i]``.

    ``commonness`` holds each shingle's quantized frequency, or 0 if it is not yet known.
    """

    set_ids: np.ndarray
    holders: np.ndarray
    grams: np.ndarray
    commonness: np.ndarray

    def __getitem__(self, selection: np.ndarray | slice) -> _Postings:
        return _Postings(
            self.set_ids,
            self.holders[selection],
            self.grams[selection],
            self.commonness[selection],
        )

    def parts_by_set(self, num_partitions: int) -> np.ndarray:
        return (self.set_ids.view(_SET_ID_DTYPE)["place"] % num_partitions).take(
            self.holders
        )

    def packed(self, partition_ids: np.ndarray) -> Iterator[Columns]:
        """Serialize the postings into one row per partition."""
        order = np.argsort(
            partition_ids.astype(np.int64) * len(self.set_ids) + self.holders
        )
        for start, end in pairwise(find_run_offsets(partition_ids[order])):
            partition = self[order[start:end]]
            run_offsets = find_run_offsets(partition.holders)
            arrays = (
                self.set_ids[partition.holders[run_offsets[:-1]]],
                np.diff(run_offsets).astype(np.int32),
                partition.grams,
                partition.commonness,
            )
            yield [int(partition_ids[order[start]])], *(
                [array.tobytes()] for array in arrays
            )

    @classmethod
    def unpacked(cls, table: pa.Table) -> _Postings:
        def decode_column(name: str, dtype: type | str) -> np.ndarray:
            return np.frombuffer(
                b"".join(value.as_buffer() for value in table[name]), dtype
            )

        set_ids, inverse = np.unique(
            decode_column("set_ids", "S16"), return_inverse=True
        )
        set_indices = inverse.astype(np.int32).repeat(
            decode_column("lengths", np.int32)
        )
        return cls(
            set_ids,
            set_indices,
            decode_column("grams", np.int64),
            decode_column("commonness", np.uint8),
        )


def compute_shingle_sets(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and their offsets.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = TokenizedTexts(texts, spaced_alphabet())
    lengths = np.diff(words.bounds)
    hashes = words.hashes()
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = words.bounds[1:].repeat(shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for positions in (starts + shift for shift in range(width)):
        shingles = shingles * GOLDEN_GAMMA + hashes.take(positions, mode="clip") * (
            positions < ends
        )
    grams, _, offsets = count_unique_per_list(
        shingles.view(np.int64), lengths_to_offsets(shingle_counts)
    )
    return grams, offsets


def assign_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``set_id``. Equal sets share a ``set_id``."""

    def compute_set_columns(texts: list[str]) -> Columns:
        grams, offsets = compute_shingle_sets(texts, width)
        return _compute_set_ids(grams, offsets), np.diff(offsets)

    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    return with_computed_columns(
        hashed_docs,
        [sanitize_text()],
        compute_set_columns,
        "set_id binary, n_shingles long",
    ).drop("text")


def find_candidate_sets(
    docs: DataFrame, num_postings: int, settings: JoinSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets to possibly have a match.

    ``num_postings`` is the total size of all documents' sets. Of a set's ``size`` shingles, ``alone`` are unique to
    it. The shared shingles are listed in ``segments``, one per fragment of the global order. ``probes`` is the prefix
    filter: the rarest shared shingles in order, enough that any two matching sets have at least one in common.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    num_partitions = max(
        math.ceil(num_postings / POSTINGS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    partitions_per_pass = math.ceil(num_partitions / settings.turns)
    hot_broadcast = spark.sparkContext.broadcast(
        _find_hot_shingles(texts, settings.width)
    )

    def partition_by_shingle(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for postings in _read_postings(batches, settings.width, *hot_broadcast.value):
            # Hot shingles are already counted, so partition their postings by set instead of hash range to avoid skew.
            partition_ids = np.where(
                postings.commonness,
                postings.parts_by_set(num_partitions),
                _assign_hash_ranges(postings.grams, num_partitions),
            )
            in_pass = partition_ids // partitions_per_pass == pass_index
            yield from postings[in_pass].packed(partition_ids[in_pass])

    def partition_shared_by_set(table: pa.Table) -> Iterator[Columns]:
        postings = _filter_shared_postings(_Postings.unpacked(table))
        return postings.packed(postings.parts_by_set(num_partitions))

    def run_counting_pass(pass_index: int) -> DataFrame:
        packed_postings = map_batches(
            texts, partial(partition_by_shingle, pass_index), _PACKED_POSTINGS_SCHEMA
        )
        return scratch.table(
            _map_packed_partitions(
                packed_postings,
                partitions_per_pass,
                partition_shared_by_set,
                _PACKED_POSTINGS_SCHEMA,
            ),
            "shared",
        )

    shared_postings = reduce(
        lambda acc, df: acc.union(df), map(run_counting_pass, range(settings.turns))
    )
    return _map_packed_partitions(
        shared_postings,
        num_partitions,
        lambda table: [_build_candidate_rows(_Postings.unpacked(table), settings)],
        _CANDIDATE_SET_SCHEMA,
    )


def _map_packed_partitions(
    packed_postings: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``part`` in its own task. Hash partitioning would put several parts in the same task."""
    arrow_schema = arrow_layout(schema)

    def process_partition(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(columns, arrow_schema) for columns in func(table)],
            arrow_schema,
        )

    return (
        packed_postings.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(process_partition, schema)
    )


def _compute_set_ids(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    spans = pairwise(offsets.tolist())
    return [
        xxhash.xxh3_128_digest(grams[start:end])[:12]
        + (end - start).to_bytes(4, "little")
        for start, end in spans
    ]


def _assign_hash_ranges(grams: np.ndarray, count: int) -> np.ndarray:
    """Assign each shingle to one of ``count`` equal hash ranges."""
    return ((grams >> 32) + 2**31) * count >> 32


def _quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize set counts to one byte on a log scale. Only a count of 1 maps to 0."""
    return (6 * np.log2(counts)).astype(np.uint8)


def _find_hot_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their quantized frequencies."""

    def count_repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_chunks = (
            (None, compute_shingle_sets(chunk["text"].to_pylist(), width)[0])
            for chunk in iter_text_chunks(batches)
        )
        for _, grams, counts in iter_partial_counts(shingle_chunks):
            yield grams[counts > 2], counts[counts > 2]

    totals = (
        map_batches(texts, count_repeated_shingles, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    hot_shingles = (
        totals.filter(col("n") >= HOT_COUNT).orderBy(desc("n"), "gram").limit(_MAX_HOT)
    )
    hot_table = hot_shingles.toArrow().sort_by("gram")
    return hot_table["gram"].to_numpy(), _quantize_frequencies(
        hot_table["n"].to_numpy()
    )


def _read_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot_shingles: np.ndarray,
    hot_frequencies: np.ndarray,
) -> Iterator[_Postings]:
    """Yield a partition's postings in batches of bounded size, deduplicating sets within each batch."""

    def build_postings(sets: dict[bytes, np.ndarray]) -> _Postings:
        grams = np.concatenate(list(sets.values()))
        frequencies = np.zeros(len(grams), np.uint8)
        is_hot, hot_indices = lookup_sorted(hot_shingles, grams)
        frequencies[is_hot] = hot_frequencies[hot_indices]
        set_indices = np.arange(len(sets), dtype=np.int32).repeat(
            list(map(len, sets.values()))
        )
        return _Postings(
            np.frombuffer(b"".join(sets), "S16"), set_indices, grams, frequencies
        )

    buffered_sets, num_postings = {}, 0
    for chunk in iter_text_chunks(batches):
        grams, offsets = compute_shingle_sets(chunk["text"].to_pylist(), width)
        buffered_sets.update(
            zip(_compute_set_ids(grams, offsets), np.split(grams, offsets[1:-1]))
        )
        num_postings += len(grams)
        if num_postings >= _POSTINGS_AT_ONCE:
            yield build_postings(buffered_sets)
            buffered_sets, num_postings = {}, 0
    if num_postings:
        yield build_postings(buffered_sets)


def _filter_shared_postings(postings: _Postings) -> _Postings:
    """Keep a partition's distinct postings whose shingle is hot or in multiple sets, and fill in ``commonness``."""
    postings = postings[np.argsort(postings.grams)]
    run_lengths = np.diff(find_run_offsets(postings.grams))
    postings = postings[
        (run_lengths > 1).repeat(run_lengths) | (postings.commonness > 0)
    ]
    postings = postings[np.lexsort((postings.holders, postings.grams))]
    postings = postings[find_run_offsets(postings.grams, postings.holders)[:-1]]
    set_counts = np.diff(find_run_offsets(postings.grams))
    frequencies = np.where(
        postings.commonness,
        postings.commonness,
        _quantize_frequencies(set_counts).repeat(set_counts),
    )
    return replace(postings, commonness=frequencies)[frequencies > 0]


def _build_candidate_rows(postings: _Postings, settings: JoinSettings) -> Columns:
    """Build the ``find_candidate_sets`` rows for a batch of sets, given all of their shared postings."""
    numerator, denominator = settings.similarity.as_integer_ratio()
    sizes = postings.set_ids.view(_SET_ID_DTYPE)["size"].astype(np.int64)
    shared_counts = np.bincount(postings.holders, minlength=len(sizes))
    min_overlaps = -(-sizes * numerator // denominator)
    is_candidate = shared_counts >= min_overlaps
    sizes = sizes[is_candidate]
    shared_counts = shared_counts[is_candidate]
    min_overlaps = min_overlaps[is_candidate]
    postings = postings[is_candidate[postings.holders]]
    postings = postings[np.lexsort((postings.grams, postings.holders))]
    offsets = lengths_to_offsets(shared_counts)
    set_indices = get_parent_indices(offsets)
    row_offsets = np.arange(len(sizes) + 1)

    segment_indices = set_indices * settings.fragments + _assign_hash_ranges(
        postings.grams, settings.fragments
    )
    segment_sizes = np.bincount(
        segment_indices, minlength=len(sizes) * settings.fragments
    )
    probe_counts = shared_counts - min_overlaps + 1
    probes = postings.grams[
        np.lexsort((postings.commonness, set_indices))[
            concat_ranges(offsets[:-1], probe_counts)
        ]
    ]
    sketch_bits = 64 * SKETCH_WORDS
    parities = np.zeros(len(sizes) * sketch_bits, np.uint8)
    np.bitwise_xor.at(
        parities, set_indices * sketch_bits + postings.grams % sketch_bits, np.uint8(1)
    )
    return (
        postings.set_ids[is_candidate].view("V16").tolist(),
        sizes,
        sizes - shared_counts,
        to_list_array(
            to_list_array(postings.grams, lengths_to_offsets(segment_sizes)),
            row_offsets * settings.fragments,
        ),
        to_list_array(probes, lengths_to_offsets(probe_counts)),
        to_list_array(np.packbits(parities).view(np.int64), row_offsets * SKETCH_WORDS),
    )
