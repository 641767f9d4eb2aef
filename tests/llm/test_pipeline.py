"""Tests that each stage of the corpus pipeline drops exactly the expected documents."""

from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm.queries import read_table, get_tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted

BENCHMARK_ITEM = generate_text(-1, 30)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 150, "aa" if doc_id % 2 else "bb")
    for doc_id in range(100)
} | {100: generate_text(0, 30_000)}
REJECTED_DOCS_BY_STAGE = {
    "language_id": {
        200: None,
        201: "",
        202: "12 34",
        203: "γλώσσα που δεν έμαθε κανείς",
    },
    "toxicity": {
        300
        + n: f"{generate_text(300 + n, 70)} blorf {generate_text(400 + n, 70)} blorf"
        for n in range(14)
    },
    "near_duplicates": {
        500: CLEAN_DOCS[1],
        501: replace_random_words(CLEAN_DOCS[3], 0, 2),
    },
    "decontamination": {
        600: f"{generate_text(600, 50)} {BENCHMARK_ITEM} {generate_text(601, 50)}"
    },
}


def write_data(spark, data_dir, docs):
    def get_language(doc_id):
        if doc_id in REJECTED_DOCS_BY_STAGE["language_id"] or doc_id == 7:
            return None
        return "bb" if doc_id in range(0, 100, 2) else "aa"

    rows = [(doc_id, text, get_language(doc_id), None, None) for doc_id, text in docs]
    labels = [
        (doc_id, int(doc_id >= 300))
        for doc_id, _ in docs
        if doc_id < 90 or doc_id in range(300, 312)
    ]
    add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "toxicity", "original"
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    remaining = CLEAN_DOCS | {
        doc_id: text
        for rejected in REJECTED_DOCS_BY_STAGE.values()
        for doc_id, text in rejected.items()
    }
    data_dir = write_data(spark, tmp_path, [*remaining.items(), (5, CLEAN_DOCS[5])])
    docs_df = input_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(REJECTED_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, remaining = spark.read.parquet(f"{data_dir}/{name}"), {
            n: remaining[n] for n in remaining if n not in REJECTED_DOCS_BY_STAGE[name]
        }
        assert (
            docs_df.schema == input_df.schema
            and dict(collect_sorted(docs_df, "doc_id", "text")) == remaining
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(corpus_pipeline.TOKENIZER_FILE))
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in CLEAN_DOCS.items()
    ]
    assert (
        collect_sorted(tokenize_stage(spark, docs_df, data_dir), "doc_id", "token_ids")
        == expected
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_data(spark, tmp_path, []))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        [],
    )
