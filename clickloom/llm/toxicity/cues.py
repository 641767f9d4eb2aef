"""Derive weak span labels from document labels by marking the words that distinguish toxic documents from clean ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    log,
    octet_length,
    try_divide,
    when,
)

from clickloom.llm.common.arrays import (
    GOLDEN_GAMMA,
    get_parent_indices,
    lookup_sorted,
    count_unique_per_list,
)
from clickloom.llm.common.counting import iter_partial_counts
from clickloom.llm.common.tasks import (
    Columns,
    eager_shuffle_cleanup,
    map_batches,
    iter_text_chunks,
    with_computed_columns,
)
from clickloom.llm.toxicity.tagger import (
    SPANS_SCHEMA,
    tokenize_words,
    tags_to_spans,
    hash_word_forms,
)
from clickloom.sources.workspace import ScratchSpace


@dataclass(frozen=True)
class CueRules:
    """Thresholds for selecting a word or stem as a toxicity cue.

    A cue must occur in at least ``min_documents`` toxic documents, and at least ``min_precision`` of the documents
    containing it must be toxic. The p-value of its association with toxic text must be below ``max_chance``.
    Occurrences are deduplicated by their two neighbouring words, so that copies of a toxic document do not turn its
    harmless words into cues. Only the top ``max_cues`` cues label the training set, which bounds the broadcast size.
    """

    min_documents: int = 2
    min_precision: float = 0.5
    max_chance: float = 1e-6
    max_cues: int = 100_000


def find_cues(labelled_docs: DataFrame, rules: CueRules = CueRules()) -> np.ndarray:
    """Return the sorted cue hashes for documents with non-null ``text`` and non-null boolean ``toxic`` columns."""
    text_bytes = octet_length("text")
    toxic_fraction = labelled_docs.agg(
        try_divide(F.sum(when(col("toxic"), text_bytes)), F.sum(text_bytes))
    ).first()[0]
    if not toxic_fraction or toxic_fraction == 1:
        return np.zeros(0, np.uint64)

    def select_significant_forms(form_counts: DataFrame, count_col: str) -> DataFrame:
        """Select the forms most overrepresented in toxic text, ranked by the Chernoff bound on their p-value."""
        total = col(count_col) + col("clean")
        class_stats = (col(count_col), toxic_fraction), (
            col("clean"),
            1 - toxic_fraction,
        )
        significance = sum(
            coalesce(count * log(count / total / prior), lit(0.0))
            for count, prior in class_stats
        )
        is_significant = (col(count_col) > toxic_fraction * total) & (
            significance >= -np.log(rules.max_chance)
        )
        return (
            form_counts.filter(is_significant)
            .orderBy(significance.desc(), "form")
            .limit(rules.max_cues)
        )

    with ScratchSpace() as scratch, eager_shuffle_cleanup(labelled_docs.sparkSession):
        meets_precision = col("toxic") >= rules.min_precision * (
            col("toxic") + col("clean")
        )
        candidates = _count_word_forms(labelled_docs).filter(
            (col("toxic") >= rules.min_documents) & meets_precision
        )
        candidates = scratch.table(
            select_significant_forms(candidates, "uses"), "suspects"
        )
        context_counts = _count_contexts(
            labelled_docs.filter("toxic"), _collect_sorted_forms(candidates)
        )
        return _collect_sorted_forms(
            select_significant_forms(
                candidates.join(context_counts, "form"), "contexts"
            )
        )


def label_cue_spans(labelled_docs: DataFrame, cues: np.ndarray) -> DataFrame:
    """Add a ``spans`` column covering words with a form that matches a cue. Non-toxic documents get no spans."""
    cues_bc = labelled_docs.sparkSession.sparkContext.broadcast(cues)

    def find_spans(texts: list[str]) -> Columns:
        words = tokenize_words(texts)
        return [
            tags_to_spans(
                words, lookup_sorted(cues_bc.value, hash_word_forms(words))[0].any(0)
            )
        ]

    toxic_text = when(col("toxic"), col("text")).otherwise("").alias("text")
    return with_computed_columns(
        labelled_docs, [toxic_text], find_spans, f"spans {SPANS_SCHEMA}"
    )


def _count_word_forms(labelled_docs: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents per word or stem, and its occurrences in toxic ones (``uses``)."""
    count_cols = ("toxic", "clean", "uses")

    def iter_forms_by_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for chunk in iter_text_chunks(batches):
            words = tokenize_words(chunk["text"].to_pylist())
            forms = hash_word_forms(words)
            unique_forms, counts, offsets = count_unique_per_list(
                forms.T.ravel(), words.bounds * len(forms)
            )
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
                get_parent_indices(offsets)
            ]
            yield from zip(
                count_cols,
                (
                    unique_forms[is_toxic],
                    unique_forms[~is_toxic],
                    unique_forms[is_toxic].repeat(counts[is_toxic]),
                ),
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for count_col, forms, counts in iter_partial_counts(
            iter_forms_by_column(batches)
        ):
            yield forms, *(counts * (count_col == name) for name in count_cols)

    partial_counts = map_batches(
        labelled_docs, count_partition, "form long, toxic long, clean long, uses long"
    )
    return partial_counts.groupBy("form").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _count_contexts(docs: DataFrame, candidate_forms: np.ndarray) -> DataFrame:
    """Count the distinct trigram ``contexts`` in which each candidate form occurs."""
    candidates_bc = docs.sparkSession.sparkContext.broadcast(candidate_forms)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            forms = hash_word_forms(tokenize_words(chunk["text"].to_pylist()))
            trigram_hashes = (
                np.roll(forms[0], 1) * GOLDEN_GAMMA + forms[0]
            ) * GOLDEN_GAMMA + np.roll(forms[0], -1)
            is_candidate = lookup_sorted(candidates_bc.value, forms)[0]
            yield forms[is_candidate].view(np.int64), trigram_hashes[
                is_candidate.nonzero()[1]
            ].view(np.int64)

    occurrences = map_batches(docs, extract_contexts, "form long, context long")
    return occurrences.groupBy("form").agg(count_distinct("context").alias("contexts"))


def _collect_sorted_forms(forms: DataFrame) -> np.ndarray:
    return np.sort(forms.select("form").toArrow()["form"].to_numpy().view(np.uint64))
