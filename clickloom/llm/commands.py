"""CLI commands for text processing. Each reads the Parquet table at ``path`` and overwrites ``output``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.extraction.articles import extract_articles
from clickloom.llm.language_id import identify_language, train_language_filters
from clickloom.llm.language_model.model import score_documents, train_language_model
from clickloom.llm.search.index import build_index
from clickloom.llm.search.top_k import search
from clickloom.llm.similarity.join import drop_near_duplicates
from clickloom.llm.similarity.shingles import JoinSettings
from clickloom.llm.tokenization.coding import encode
from clickloom.llm.tokenization.counting import count_tokens
from clickloom.llm.toxicity.scoring import train_toxicity_model, score_toxicity
from clickloom.llm.url_filter import apply_url_rules
from clickloom.sources.outputs import OutputDirectory


def filter_urls(path: str, rules: str, output: OutputDirectory) -> None:
    """Filter out pages blocked by a rules table (host, path, action)."""
    output.replace_table(
        apply_url_rules(_read(output, path), _read(output, rules)).filter(
            "verdict = 'allow'"
        )
    )


def extract(path: str, output: OutputDirectory) -> None:
    """Replace each page's HTML with its extracted article text."""
    output.replace_table(extract_articles(_read(output, path)).drop("html"))


def label_languages(path: str, examples: str, output: OutputDirectory) -> None:
    """Add each document's language, using a model trained on a table of examples (text, lang)."""
    output.replace_table(
        identify_language(
            _read(output, path), train_language_filters(_read(output, examples))
        )
    )


def label_toxicity(path: str, labels: str, output: OutputDirectory) -> None:
    """Add toxicity scores and toxic spans, training on labels (doc_id, toxic) for a subset of the documents."""
    docs = _read(output, path)
    output.replace_table(
        score_toxicity(docs, train_toxicity_model(docs, _read(output, labels)))
    )


def deduplicate(
    path: str, output: OutputDirectory, words: int = 5, threshold: float = 0.8
) -> None:
    """Keep one document per near-duplicate cluster, using Jaccard similarity on word shingles of size ``words``."""
    output.replace_table(
        drop_near_duplicates(_read(output, path), JoinSettings(words, threshold))
    )


def decontaminate(path: str, benchmark: str, output: OutputDirectory) -> None:
    """Drop documents containing an item from a benchmark table (item_id, text), even a re-parameterised one."""
    output.replace_table(
        drop_contaminated(_read(output, path), _read(output, benchmark))
    )


def score_likelihood(path: str, examples: str, output: OutputDirectory) -> None:
    """Write each document's log10 probability under a language model trained on a table of example texts."""
    output.replace_table(
        score_documents(
            _read(output, path), train_language_model(_read(output, examples))
        )
    )


def search_documents(
    path: str, queries: str, output: OutputDirectory, k: int = 10
) -> None:
    """Write the top-k documents by BM25 score for each row of a queries table (query_id, text)."""
    output.replace_table(
        search(build_index(_read(output, path)), _read(output, queries), k)
    )


def add_token_counts(path: str, tokenizer: str, output: OutputDirectory) -> None:
    """Add each document's token count, using a byte-level BPE tokenizer loaded from a JSON file."""
    output.replace_table(count_tokens(_read(output, path), tokenizer))


def tokenize(path: str, tokenizer: str, output: OutputDirectory) -> None:
    """Replace each document's text with token IDs, using a byte-level BPE tokenizer loaded from a JSON file."""
    output.replace_table(encode(_read(output, path), tokenizer).drop("text"))


def _read(output: OutputDirectory, path: str) -> DataFrame:
    return output.spark.read.parquet(path)


COMMANDS: dict[str, Callable] = {
    "filter-urls": filter_urls,
    "extract": extract,
    "label-languages": label_languages,
    "label-toxicity": label_toxicity,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "score-likelihood": score_likelihood,
    "search": search_documents,
    "count-tokens": add_token_counts,
    "tokenize": tokenize,
}
