"""Named queries that apply the text operators to the full tables in a dataset directory.

Each query takes ``(spark, data_dir)``. The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``
as ``<table>.parquet``. The ``TOKENIZER_DIR`` environment variable points to the directory of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)
from pyspark.sql.types import StructType

from clickloom.llm.decontamination import flag_contaminated
from clickloom.llm.extraction.articles import extract_articles
from clickloom.llm.language_id import identify_language, train_language_filters
from clickloom.llm.language_model.model import score_documents, train_language_model
from clickloom.llm.search.index import build_index
from clickloom.llm.search.top_k import search
from clickloom.llm.similarity.join import group_near_duplicates
from clickloom.llm.similarity.shingles import JoinSettings
from clickloom.llm.tokenization.coding import encode_and_decode
from clickloom.llm.tokenization.counting import count_tokens
from clickloom.llm.toxicity.scoring import train_toxicity_model, score_toxicity
from clickloom.llm.url_filter import apply_url_rules
from clickloom.sources.literals import create_literal_df
from clickloom.sources.parquet import repartition_for_parsing

CONTEXT_TOKENS = 512

# Each rule is (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table. Documents are expensive to process, so they are repartitioned if the session enables it."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return repartition_for_parsing(df) if table_name == "documents" else df


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches across all documents, using the full text of every 50th document as a query."""
    docs = read_table(spark, data_dir, "documents")
    queries_df = docs.filter(col("doc_id") % 50 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries_df, k=10)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and page boilerplate."""
    articles_df = extract_articles(read_table(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a verbatim or re-parameterised benchmark item, with the matched item and its overlap."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and language model log10 probabilities. One fifth is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingle sets have at least 85% Jaccard similarity."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), JoinSettings(width=4, threshold=0.85)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in UTF-8 bytes and byte-level BPE tokens, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels for one fifth are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and its verdict. Unmatched pages are allowed."""
    rules_df = create_literal_df(
        spark, StructType.fromDDL("host string, path string, action string"), URL_RULES
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and checksums of its token IDs and decoded text."""
    tokenized_df = encode_and_decode(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("word_bpe_49k.json"),
    )
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
