"""Training corpus pipeline: language ID, toxicity filtering, near-deduplication, decontamination and BPE encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the dataset directory. Every stage except the last returns a subset of its input rows. Outputs are materialized as
Parquet in the cluster's shared directory, so executor loss never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from clickloom.llm.common.tasks import filter_by_text
from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_filters,
)
from clickloom.llm.queries import read_table, get_tokenizer_path
from clickloom.llm.similarity.join import drop_near_duplicates
from clickloom.llm.similarity.shingles import JoinSettings
from clickloom.llm.tokenization.coding import encode_and_decode
from clickloom.llm.toxicity.scoring import train_toxicity_model, score_toxicity
from clickloom.sources.workspace import ScratchSpace, materialize

MIN_LANGUAGE_SCORE = 0.5
MAX_TOXICITY = 0.5
NEAR_DUPLICATE_SETTINGS = JoinSettings(width=5, threshold=0.8)
TOKENIZER_FILE = "word_bpe_49k.json"

# Executor heaps stay large after the earlier stages, so the encoder uses a smaller cache than its default.
ENCODER_CACHE_SIZE = 340_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half of the text matches one of the languages learned from ``lang``.

    Null texts, empty texts and texts without letters are dropped. A null ``lang`` only excludes a document from
    training; if every ``lang`` is null, no language is learned and all documents are dropped.
    """
    filters = train_language_filters(docs)
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return filter_by_text(
        docs, lambda texts: identify_language(texts, filters), is_known_language
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset. Null and empty texts are kept."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_text(
        docs, lambda texts: score_toxicity(texts, model), col("toxicity") < MAX_TOXICITY
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest ID per group. Empty texts are kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even a re-parameterised one. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and ``decoded`` text. A null text has no tokens."""
    encoded = encode_and_decode(
        docs.select("doc_id", "text"),
        get_tokenizer_path(TOKENIZER_FILE),
        ENCODER_CACHE_SIZE,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping the final output and deleting the intermediate ones."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
