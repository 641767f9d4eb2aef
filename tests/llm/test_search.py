"""Tests that sharded search with pruning returns the same ranking as brute-force BM25 scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickloom.llm.search import index as indexing
from clickloom.llm.search import wand
from clickloom.llm.search.index import build_index, read_segments, count_terms
from clickloom.llm.search.top_k import build_query_block, search
from clickloom.llm.search.wand import Bm25, ShardSearch
from tests.llm.support import documents, generate_text, table, add_conflicting_columns
from tests.support import collect_sorted

QUERY_SCHEMA = "query_id long, text string"
TEXTS = [
    generate_text(seed % 450, 5 + seed % 90, "aa" if seed % 3 else "bb")
    for seed in range(600)
]


def brute_force_search(texts, queries, k, bm25=Bm25()):
    term_freqs = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def compute_score(tf, terms):
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * tf.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        return math.fsum(
            idf[term] * tf[term] * (bm25.k1 + 1) / (tf[term] + length_norm)
            for term in terms
        )

    for query_id, text in queries:
        terms = set(re.findall(r"\w+", text.lower()))
        hits = sorted(
            (-compute_score(tf, terms & tf.keys()), n)
            for n, tf in enumerate(term_freqs)
            if terms & tf.keys()
        )
        for rank, (neg_score, doc_id) in enumerate(hits[:k], start=1):
            yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-5)


@pytest.fixture(scope="module")
def index(spark):
    return build_index(documents(spark, TEXTS), segment_documents=16)


@pytest.mark.parametrize(
    ("k", "bm25", "block_terms"), [(10, Bm25(), 10**6), (1, Bm25(k1=2.0, b=0.3), 500)]
)
def test_ranking_matches_brute_force_with_ties_and_query_blocks(
    spark, index, k, bm25, block_terms
):
    queries = list(
        enumerate(
            [
                *TEXTS[::25],
                *(generate_text(-seed, 2) for seed in range(1, 20)),
                "KA!",
                "unheard of",
            ]
        )
    )
    hits_df = search(index, table(spark, QUERY_SCHEMA, queries), k, bm25, block_terms)
    assert collect_sorted(hits_df) == list(brute_force_search(TEXTS, queries, k, bm25))


def test_pruning_skips_most_documents(spark, index):
    queries = [
        (query_id, count_terms([text])[0].tolist())
        for query_id, text in enumerate(TEXTS[:20])
    ]
    _, query_block = build_query_block(
        table(spark, "query long, terms array<long>", queries), index, Bm25()
    )
    shard = ShardSearch(query_block, k=1)
    for segment in read_segments(index.segments.toArrow().to_batches()):
        shard.visit(segment)
    assert shard.results()[1].tolist() == list(range(20))
    assert shard.fully_scored < 0.05 * len(queries) * len(TEXTS)


def generate_zipf_texts(lengths):
    """Generate synthetic texts of numbered words with Zipf-like frequencies, as in natural language."""
    rng = np.random.default_rng(0)
    return [
        " ".join(f"w{rank}" for rank in (20_000 ** rng.random(length)).astype(int))
        for length in lengths
    ]


def build_and_search_shard(spark, texts, query_texts, k):
    index = build_index(documents(spark, texts).coalesce(1))
    queries = [
        (query_id, count_terms([text])[0].tolist())
        for query_id, text in enumerate(query_texts)
    ]
    shard = ShardSearch(
        build_query_block(
            table(spark, "query long, terms array<long>", queries), index, Bm25()
        )[1],
        k,
    )
    for segment in read_segments(index.segments.toArrow().to_batches()):
        shard.visit(segment)
    return shard


def test_prunes_long_documents_despite_high_term_overlap(spark):
    texts = generate_zipf_texts([2000] * 300)
    assert build_and_search_shard(
        spark, texts, texts[:10], k=5
    ).fully_scored < 0.05 * 10 * len(texts)


def test_ranking_matches_brute_force_when_documents_share_blocks(spark, monkeypatch):
    monkeypatch.setattr(wand, "SEGMENT_BLOCKS", 64)
    texts = generate_zipf_texts([3, 30, 2000, *[5, 20, 60, 200] * 60, *[2000] * 20]) * 2
    query_ids, doc_ids, scores = build_and_search_shard(
        spark, texts, texts[:7], k=5
    ).results()
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_search(
            texts, enumerate(texts[:7]), 5
        )
    ]
    assert list(zip(query_ids, doc_ids, scores)) == expected


def test_similar_documents_share_segments_at_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(indexing, "_POSTINGS_IN_MEMORY", 1000)
    monkeypatch.setattr(indexing, "_POSTINGS_APART", 1)
    docs_df = documents(spark, [f"kind{n % 3} kind{n % 3} word{n}" for n in range(200)])
    segments = list(
        indexing._build_segments(
            indexing._read_documents(docs_df.toArrow().to_batches()), 64
        )
    )
    assert sorted(doc_id for segment in segments for doc_id in segment.doc_ids) == list(
        range(200)
    )
    assert len(segments) > 3 and all(
        len(set(segment.doc_ids % 3)) == 1 for segment in segments
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 60_000)} needle"
    rows = [
        (1, None),
        (2, "?"),
        (None, "needle"),
        (4, "Pin"),
        (4, "Pin"),
        (3, "pin"),
        (-5, long_text),
    ]
    index = build_index(
        add_conflicting_columns(documents(spark, rows), "terms", "score")
    )
    queries_df = table(
        spark,
        QUERY_SCHEMA,
        [
            (1, None),
            (2, ""),
            (3, "pin"),
            (4, "needle"),
            (4, "needle"),
            (None, long_text),
        ],
    )
    hits = collect_sorted(
        search(index, add_conflicting_columns(queries_df, "doc_id", "query", "rank")),
        "query_id",
        "rank",
        "doc_id",
    )
    assert hits == [
        (3, 1, 3),
        (3, 2, 4),
        (3, 3, 4),
        (4, 1, -5),
        (4, 1, -5),
        (None, 1, -5),
    ]


def test_handles_empty_inputs(spark, index):
    assert search(index, table(spark, QUERY_SCHEMA)).collect() == []
    assert (
        search(
            build_index(documents(spark, [])), table(spark, QUERY_SCHEMA, [(1, "ka")])
        ).collect()
        == []
    )
