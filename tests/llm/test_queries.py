"""Tests for the text reports on sample data, against SQL, a reference tokenizer, source HTML or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from clickloom.llm import queries, queries_sql
from tests.support import assert_tables_equal


def join_with_table(report_df, data_dir, table_name):
    """Convert a report to pandas and join it one-to-one with a source table on their shared columns."""
    return report_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), validate="one_to_one"
    )


def compute_hash_buckets(docs, num_buckets):
    return docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS_SQL),
    ],
    ids=["URL verdicts", "similar documents"],
)
def test_report_matches_reference_sql(spark, sample_data, report, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{sample_data}/{table_name}.parquet").create_view(
                table_name
            )
        assert_tables_equal(
            report(spark, sample_data).toArrow(), conn.sql(statement).to_arrow_table()
        )


def test_every_fiftieth_document_retrieves_itself(spark, sample_data):
    hits = queries.related_documents(spark, sample_data).toPandas()
    doc_ids = pd.read_parquet(f"{sample_data}/documents.parquet").doc_id
    assert set(hits.query_id[hits.query_id == hits.doc_id]) == set(
        doc_ids[doc_ids % 50 == 0]
    )
    assert hits.groupby("query_id")["rank"].max().max() == 10


def test_extracted_text_matches_article_element(spark, sample_data):
    for page in join_with_table(
        queries.page_articles(spark, sample_data), sample_data, "pages"
    ).itertuples():
        blocks = re.split(
            "</?(?:h1|p|br?)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert page.n_chars == len(page.text)


def test_flags_documents_containing_benchmark_items(spark, sample_data):
    items = pd.read_parquet(f"{sample_data}/benchmark.parquet").text
    docs = join_with_table(
        queries.benchmark_leaks(spark, sample_data), sample_data, "documents"
    )
    contains_item = docs.text.map(lambda text: any(item in text for item in items))
    assert (
        contains_item.any()
        and docs.contaminated[contains_item].all()
        and docs.contaminated[~contains_item].mean() < 0.005
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_data
):
    scores = queries.language_model_scores(spark, sample_data).toPandas()
    held_out = scores[scores.held_out]
    train = scores[~scores.held_out]
    assert scores.held_out.equals(compute_hash_buckets(scores, 5) == 1)
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15


def test_detects_toxicity_in_held_out_documents(spark, sample_data):
    scores = join_with_table(
        queries.toxicity_scores(spark, sample_data), sample_data, "labels"
    )
    held_out = scores[scores.held_out]
    assert (
        scores.held_out.equals(compute_hash_buckets(scores, 5) == 0)
        and scores.score.between(0, 1).all()
    )
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().min() >= 0.8


def test_identifies_language_of_held_out_documents(spark, sample_data):
    docs = join_with_table(
        queries.document_languages(spark, sample_data), sample_data, "documents"
    )
    assert (
        docs.held_out.equals(compute_hash_buckets(docs, 3) == 1)
        and docs.score.between(0, 1).all()
    )
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() >= 0.99


def test_token_counts_match_reference_tokenizer(spark, sample_data):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    for doc in join_with_table(
        queries.token_counts(spark, sample_data), sample_data, "documents"
    ).itertuples():
        num_tokens = len(tokenizer.encode(doc.text, add_special_tokens=False))
        assert (doc.n_bytes, doc.n_tokens, doc.over_limit) == (
            len(doc.text.encode()),
            num_tokens,
            num_tokens > 512,
        )


def test_token_digests_match_reference_tokenizer(spark, sample_data):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    for doc in join_with_table(
        queries.token_digests(spark, sample_data), sample_data, "documents"
    ).itertuples():
        token_ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert (doc.n_tokens, doc.ids_sha256, doc.decoded_sha256) == (
            len(token_ids),
            *digests,
        )
