"""Block-max WAND (Broder et al., 2003; Ding and Suel, 2011) over one shard, vectorized across queries.

Each query tracks its current top k documents and uses the lowest of their scores as its threshold. The shard's
segments are scanned in order, and a document is scored only if its upper bounds reach the threshold:

1. Skip a segment if the maximum scores of the query's posting lists sum to less than the threshold.
2. Skip a document block if its block maxima sum to less than the threshold. The remaining documents are pivots.
3. Fully score the pivots, highest upper bound first. Their scores raise the threshold, which prunes further pivots.

The papers advance one cursor per list; here, each step is an array operation over a segment and a batch of queries.
All lists share the same block boundaries and block maxima are quantized upward to small integers (Dimopoulos et al.,
2013), so step 2 sums rows of bytes. Term scores are integer multiples of ``SCORE_UNIT``, so sums are exact in any
order and identical documents get identical scores regardless of their shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clickloom.llm.common.arrays import (
    lengths_to_offsets,
    get_chunk_offsets,
    get_parent_indices,
    lookup_sorted,
    concat_ranges,
    reduce_lists,
    find_run_offsets,
)
from clickloom.llm.search.index import LONG_DOCUMENT_TERMS, Segment

SCORE_UNIT = 2.0**-28

# Maximum blocks per segment. Blocks are balanced by posting count: one long document or several short ones each.
SEGMENT_BLOCKS = 10_240

# A posting list is long if its length is at least this fraction of the segment's block count. Long lists are stored
# as a dense row ("line") of block maxima. Short lists are stored in fixed-size chunks ("pieces") that are read whole.
_LONG_LIST_SHARE, _PIECE_POSTINGS = 1 / 16, 8

# Number of block maxima that can be summed without overflowing their dtype. Only adding those sums needs a wider one.
_LINES_PER_SUM = 8

# Approximate batch sizes for query terms and for rows of block maxima.
_TERMS_AT_ONCE, _LINES_AT_ONCE = 2**14, 2**6


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Each query term scores ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries with corpus-wide statistics for their ``terms``, which are sorted in ascending order.

    The term indices of query ``i`` are ``term_numbers[bounds[i]:bounds[i + 1]]``.
    """

    term_numbers: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    mean_length: float
    bm25: Bm25


class ShardSearch:
    """The running top k documents for each query in a block, ordered by descending score, then ascending id."""

    def __init__(self, queries: QueryBlock, k: int) -> None:
        self._queries, self._k = queries, k
        self._scores = np.zeros((len(queries.bounds) - 1, k))
        self._doc_ids = np.zeros(self._scores.shape, np.int64)
        self.fully_scored = 0

    def visit(self, segment: Segment) -> None:
        """Search one segment and update the top-k results."""
        queries = self._queries
        posting_lists = _ScoredPostingLists(segment, queries)
        for start, end in pairwise(
            get_chunk_offsets(np.diff(queries.bounds) + 64, _TERMS_AT_ONCE)
        ):
            list_indices = posting_lists.of_term.take(
                queries.term_numbers[queries.bounds[start] : queries.bounds[end]]
            )
            offsets = queries.bounds[start : end + 1] - queries.bounds[start]
            is_active = reduce_lists(
                np.add, posting_lists.maxima.take(list_indices), offsets
            ) >= self._thresholds(slice(start, end))
            if is_active.any():
                cursors = _Cursors(
                    posting_lists,
                    list_indices[is_active.repeat(np.diff(offsets))],
                    lengths_to_offsets(np.diff(offsets)[is_active]),
                )
                self._search(start + np.flatnonzero(is_active), posting_lists, cursors)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of every hit."""
        query_indices, ranks = np.nonzero(self._scores)
        return (
            query_indices,
            self._doc_ids[query_indices, ranks],
            self._scores[query_indices, ranks] * SCORE_UNIT,
        )

    def _thresholds(self, query_indices: np.ndarray | slice) -> np.ndarray:
        """Return each query's minimum competitive score. A tie can still win on id; a zero score is never a hit."""
        return np.maximum(self._scores[query_indices, -1], 1)

    def _search(
        self,
        query_indices: np.ndarray,
        posting_lists: _ScoredPostingLists,
        cursors: _Cursors,
    ) -> None:
        rows = np.arange(len(query_indices))
        upper_bounds = cursors.block_max_sums()
        for block_limit in (
            min(self._k + 2, posting_lists.blocks),
            posting_lists.blocks,
        ):
            cutoffs = self._thresholds(query_indices[rows]) // posting_lists.level
            is_active = upper_bounds.max(axis=1) >= cutoffs
            if not is_active.any():
                return
            rows, upper_bounds, cutoffs = (
                rows[is_active],
                upper_bounds[is_active],
                np.maximum(cutoffs[is_active], 1).astype(upper_bounds.dtype),
            )
            over_limit = (
                np.count_nonzero(upper_bounds >= cutoffs[:, None], axis=1) > block_limit
            )
            cutoffs[over_limit] = np.partition(
                upper_bounds[over_limit], -block_limit, axis=1
            )[:, -block_limit]
            flat_indices = np.flatnonzero(upper_bounds >= cutoffs[:, None])
            upper_bounds.flat[flat_indices] = 0
            query_rows, block_ids = np.divmod(flat_indices, posting_lists.blocks)
            block_sizes = np.diff(posting_lists.block_bounds)[block_ids]
            query_rows = rows[query_rows].repeat(block_sizes)
            pivots = concat_ranges(posting_lists.block_bounds[block_ids], block_sizes)
            self._offer(
                query_indices[query_rows],
                posting_lists.doc_ids[pivots],
                cursors.scores(query_rows, pivots),
            )
            self.fully_scored += len(pivots)

    def _offer(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_competitive = scores >= self._thresholds(query_indices)
        updated_queries = np.unique(query_indices[is_competitive])
        query_indices = np.concatenate(
            [query_indices[is_competitive], updated_queries.repeat(self._k)]
        )
        doc_ids = np.concatenate(
            [doc_ids[is_competitive], self._doc_ids[updated_queries].ravel()]
        )
        scores = np.concatenate(
            [scores[is_competitive], self._scores[updated_queries].ravel()]
        )
        order = np.lexsort((doc_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self._doc_ids[updated_queries], self._scores[updated_queries] = (
            doc_ids[top_k],
            scores[top_k],
        )


class _ScoredPostingLists:
    """A segment's posting lists for the queried terms, with their scores and per-list and per-block maxima.

    The last list is an empty sentinel for terms missing from the segment. Block maxima are quantized in steps of
    ``level``.
    """

    def __init__(self, segment: Segment, queries: QueryBlock) -> None:
        is_queried, term_indices = lookup_sorted(queries.terms, segment.terms)
        self.doc_ids = segment.doc_ids
        self.of_term = np.full(len(queries.terms), len(term_indices))
        self.of_term[term_indices] = np.arange(len(term_indices))
        sizes = np.append(segment.list_sizes[is_queried].astype(np.int64), 0)
        posting_mask = is_queried.repeat(segment.list_sizes)
        offsets = lengths_to_offsets(sizes)
        doc_indices = segment.postings[posting_mask]
        term_freqs = segment.counts[posting_mask]

        k1, b = queries.bm25.k1, queries.bm25.b
        length_norms = k1 * (1 - b + b * segment.lengths / queries.mean_length)
        weights = queries.idf[term_indices] * (k1 + 1) / SCORE_UNIT
        scores = np.ceil(
            weights.repeat(sizes[:-1])
            * term_freqs
            / (term_freqs + length_norms.take(doc_indices))
        )
        self.maxima = reduce_lists(np.maximum, scores, offsets)

        doc_order = np.argsort(doc_indices, stable=True)
        self.document_lists = get_parent_indices(offsets).take(doc_order)
        self.document_scores = scores.take(doc_order)
        self.document_bounds = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(self.doc_ids))
        )

        postings_per_block = len(segment.postings) // SEGMENT_BLOCKS + 1
        self.block_bounds = np.array(
            get_chunk_offsets(np.bincount(segment.postings), postings_per_block)
        )
        self.blocks = len(self.block_bounds) - 1
        is_long_list = sizes >= _LONG_LIST_SHARE * self.blocks

        # Long documents match many low-scoring terms, so rounding error accumulates and needs finer quantization.
        has_long_docs = len(segment.postings) >= LONG_DOCUMENT_TERMS * len(self.doc_ids)
        self._line_type, self.sum_type = (
            (np.uint16, np.uint32) if has_long_docs else (np.uint8, np.uint16)
        )
        max_quantized = np.iinfo(self._line_type).max // _LINES_PER_SUM
        max_block_sum = reduce_lists(
            np.add, self.document_scores, self.document_bounds[self.block_bounds]
        ).max()
        self.level = (
            max(
                self.maxima[is_long_list].max(initial=0) // max_quantized,
                self.maxima.max() // 0xFFFF,
                max_block_sum // 2**31,
            )
            + 1
        )
        quantized_scores = np.ceil(scores / self.level).astype(np.uint32)
        block_ids = (
            get_parent_indices(self.block_bounds).astype(np.uint16).take(doc_indices)
        )
        self._lay_out_lines(
            offsets[:-1], sizes * is_long_list, block_ids, quantized_scores
        )
        self._lay_out_pieces(
            offsets[:-1], sizes * ~is_long_list, block_ids, quantized_scores
        )

    def _lay_out_lines(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        block_ids: np.ndarray,
        quantized_scores: np.ndarray,
    ) -> None:
        """Build a ``line_maxima`` row for each long list, indexed by ``lines``. Other lists map to the all-zero row 0."""
        self.lines = np.cumsum(sizes > 0, dtype=np.int32) * (sizes > 0)
        self.line_maxima = np.zeros(
            (self.lines.max() + 1, self.blocks), self._line_type
        )
        posting_indices = concat_ranges(starts, sizes)
        flat_indices = (self.lines * np.intp(self.blocks)).repeat(
            sizes
        ) + block_ids.take(posting_indices)
        np.maximum.at(
            self.line_maxima.reshape(-1),
            flat_indices,
            quantized_scores.take(posting_indices).astype(self._line_type),
        )

    def _lay_out_pieces(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        block_ids: np.ndarray,
        quantized_scores: np.ndarray,
    ) -> None:
        """Split the short lists into ``pieces``, packing each posting as a 16-bit quantized score and a 16-bit block id.

        The last piece of each list is zero-padded, which does not affect the sums.
        """
        piece_counts = -(-sizes // _PIECE_POSTINGS)
        offsets = lengths_to_offsets(piece_counts)
        self.piece_spans = np.column_stack([offsets[:-1], piece_counts]).astype(
            np.int32
        )
        self.pieces = np.zeros((offsets[-1], _PIECE_POSTINGS), np.uint32)
        packed_postings = (quantized_scores << 16 | block_ids).take(
            concat_ranges(starts, sizes)
        )
        self.pieces.reshape(-1)[
            concat_ranges(offsets[:-1] * _PIECE_POSTINGS, sizes)
        ] = packed_postings


class _Cursors:
    """The posting lists of a query batch. The query in row ``i`` uses ``list_indices[offsets[i]:offsets[i + 1]]``."""

    def __init__(
        self,
        posting_lists: _ScoredPostingLists,
        list_indices: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._lists = posting_lists
        self._numbers = list_indices
        self._bounds = offsets

    def block_max_sums(self) -> np.ndarray:
        """Return a quantized upper bound on document scores for each query and block."""
        posting_lists, (line_indices, line_offsets) = self._lists, self._lines()
        upper_bounds = np.zeros(
            (len(self._bounds) - 1, posting_lists.blocks), np.uint32
        )
        for block_sums, (first, end) in zip(
            upper_bounds, pairwise(line_offsets.tolist())
        ):
            for start in range(first, end, _LINES_AT_ONCE):
                maxima = posting_lists.line_maxima.take(
                    line_indices[start : min(start + _LINES_AT_ONCE, end)], axis=0
                )
                partial_sums = np.add.reduce(
                    maxima.reshape(_LINES_PER_SUM, -1), dtype=maxima.dtype
                )
                block_sums += np.add.reduce(
                    partial_sums.reshape(-1, posting_lists.blocks),
                    dtype=posting_lists.sum_type,
                )
        starts, sizes = posting_lists.piece_spans.take(self._numbers, axis=0).T
        piece_indices = concat_ranges(starts, sizes)
        for block_sums, (start, end) in zip(
            upper_bounds, pairwise(lengths_to_offsets(sizes)[self._bounds].tolist())
        ):
            packed_postings = posting_lists.pieces.take(
                piece_indices[start:end], axis=0
            ).ravel()
            np.add.at(block_sums, packed_postings & 0xFFFF, packed_postings >> 16)
        return upper_bounds

    def scores(self, query_rows: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Compute exact scores for (query, document) pairs, given in ascending order of ``query_rows``."""
        posting_lists, scores = self._lists, []
        spans = list(
            map(
                slice,
                posting_lists.document_bounds[doc_indices].tolist(),
                posting_lists.document_bounds[doc_indices + 1].tolist(),
            )
        )
        in_query = np.zeros(len(posting_lists.maxima), bool)
        for start, end in pairwise(find_run_offsets(query_rows).tolist()):
            list_indices = self._numbers[
                self._bounds[query_rows[start]] : self._bounds[query_rows[start] + 1]
            ]
            in_query[list_indices] = True
            scores += [
                posting_lists.document_scores[span].dot(
                    in_query[posting_lists.document_lists[span]]
                )
                for span in spans[start:end]
            ]
            in_query[list_indices] = False
        return np.array(scores)

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's line indices, zero-padded to a multiple of ``_LINES_PER_SUM``, and their offsets."""
        line_indices = self._lists.lines.take(self._numbers)
        long_list_positions = np.flatnonzero(line_indices > 0)
        sizes = np.diff(np.searchsorted(long_list_positions, self._bounds))
        offsets = lengths_to_offsets(sizes + -sizes % _LINES_PER_SUM)
        padded = np.zeros(offsets[-1], np.intp)
        padded[concat_ranges(offsets[:-1], sizes)] = line_indices.take(
            long_list_positions
        )
        return padded, offsets
