"""Top-k BM25 search: query every shard of an index and merge the results."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)

from clickloom.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    lookup_sorted,
)
from clickloom.llm.common.tasks import (
    Columns,
    eager_shuffle_cleanup,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.search.index import InvertedIndex, read_segments, count_terms
from clickloom.llm.search.wand import Bm25, QueryBlock, ShardSearch
from clickloom.sources.workspace import ScratchSpace, checkpoint_df

# Target number of terms per query block. A block of this size is about 30 MB to broadcast.
BLOCK_TERMS = 2**22

# Approximate maximum number of words per shard, so that retrying a failed task takes only minutes.
_SHARD_WORDS = 2**28


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` BM25 hits (``rank``, ``doc_id``, ``score``) for each query (``query_id``, ``text``).

    Each distinct term in the full query text counts once, with IDF ln(1 + (N - n + 0.5) / (n + 0.5)) for a term found
    in n of N documents. Ties are broken by ascending ``doc_id``. A hit must match at least one term, so null or empty
    queries return no hits. Each query row is ranked independently, even if its id is null or duplicated.

    Each task scores one shard using corpus-wide statistics, so merging the per-shard results gives the exact global
    top k. The index is scanned once per query block and is never shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def extract_terms(texts: list[str]) -> Columns:
        terms, _, offsets = count_terms(texts)
        return [to_list_array(terms, offsets)]

    tokenized = with_computed_columns(
        queries.select("query_id", "text"),
        [sanitize_text()],
        extract_terms,
        "terms array<long>",
    ).drop("text")
    with ScratchSpace() as scratch, eager_shuffle_cleanup(queries.sparkSession):
        keyed_queries = scratch.table(
            tokenized.withColumn("query", monotonically_increasing_id()), "queries"
        )
        num_blocks = math.ceil(
            (keyed_queries.agg(F.sum(size("terms") + k)).first()[0] or 1) / block_terms
        )
        block_expr = pmod(xxhash64("query"), lit(num_blocks))
        hits_dir = scratch.folder(queries.sparkSession, "hits")
        for block_id in range(num_blocks):
            _search_block(
                index,
                keyed_queries.filter(block_expr == block_id),
                k,
                bm25,
                f"{hits_dir}/block={block_id}",
            )
        hits = queries.sparkSession.read.parquet(hits_dir).join(keyed_queries, "query")
        return checkpoint_df(hits.select("query_id", "rank", "doc_id", "score"))


def _search_block(
    index: InvertedIndex, queries: DataFrame, k: int, bm25: Bm25, output_path: str
) -> None:
    sc = queries.sparkSession.sparkContext
    block_broadcast = sc.broadcast(build_query_block(queries, index, bm25))

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_keys, block = block_broadcast.value
        searcher = ShardSearch(block, k)
        for segment in read_segments(batches):
            searcher.visit(segment)
        query_indices, doc_ids, scores = searcher.results()
        yield query_keys[query_indices], doc_ids, scores

    # Score thresholds rise as a shard is scanned, so a few large shards prune more than many small ones.
    shards = index.segments.coalesce(
        max(sc.defaultParallelism, index.words // _SHARD_WORDS)
    )
    hits = map_batches(shards, search_shard, "query long, doc_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    try:
        hits.withColumn("rank", rank).filter(col("rank") <= k).write.parquet(
            output_path
        )
    finally:
        block_broadcast.destroy()


def build_query_block(
    queries: DataFrame, index: InvertedIndex, bm25: Bm25
) -> tuple[np.ndarray, QueryBlock]:
    """Return the queries' surrogate keys and their ``QueryBlock``, dropping terms that are not in the index."""
    distinct_terms = queries.select(explode("terms").alias("term")).distinct()
    term_stats = (
        index.frequencies.join(distinct_terms, "term").toArrow().sort_by("term")
    )
    terms = term_stats["term"].to_numpy()
    doc_freqs = term_stats["documents"].to_numpy()
    idf = np.log1p((index.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    query_table = queries.select("query", "terms").toArrow()
    query_terms, offsets = from_list_array(query_table["terms"].combine_chunks())
    is_indexed, term_indices = lookup_sorted(terms, query_terms)
    mean_length = index.words / max(index.documents, 1)
    block = QueryBlock(
        term_indices.astype(np.int32),
        lengths_to_offsets(is_indexed)[offsets],
        terms,
        idf,
        mean_length,
        bm25,
    )
    return query_table["query"].to_numpy(), block
