"""Train the language model on a corpus, and score documents with the model and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from clickloom.llm.common.arrays import to_list_array, reduce_lists
from clickloom.llm.common.tasks import (
    Columns,
    eager_shuffle_cleanup,
    iter_text_chunks,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.common.training import AdaGradWeights, run_training_round
from clickloom.llm.language_model.lexicon import (
    SMOOTHING,
    Lexicon,
    count_corpus_tokens,
    hash_tokens,
)
from clickloom.llm.language_model.maxent import FactoredSoftmax
from clickloom.sources.workspace import checkpoint_df, temporary_table

# Each training task emits a full table of weight deltas, so cap the tasks per core. More than one task per core is
# used only if each still processes at least one token per weight.
_MAX_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    The model has ``classes`` classes of ``classes`` outputs each, and ``2 ** row_bits`` rows of ``classes`` weights.
    See ``FactoredSoftmax`` for ``contexts``. Training runs one epoch split into ``mixes`` rounds, averaging the tasks'
    weights after each round. Counts for up to ``2 ** table_bits`` frequent tokens are broadcast.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    classes: int = 32
    row_bits: int = 17
    table_bits: int = 19
    mixes: int = 2
    rate: float = 1.0
    damping: float = 16.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. The full token ``counts`` grow with the corpus, so they remain a DataFrame."""

    counts: DataFrame
    lexicon: Lexicon
    softmax: FactoredSoftmax
    weights: AdaGradWeights


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on all tokens in the ``text`` column. A null text counts as one EOS token, and rows are not deduplicated.

    Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended. An empty corpus produces a
    model with no known tokens that assigns every token the same probability.
    """
    sc = docs.sparkSession.sparkContext
    with eager_shuffle_cleanup(docs.sparkSession):
        counts_df = checkpoint_df(count_corpus_tokens(docs))
    lexicon = Lexicon.of(counts_df, settings.classes**2, settings.table_bits)
    softmax = FactoredSoftmax(lexicon.masses, settings.contexts)
    weights = AdaGradWeights(settings.row_bits, settings.classes)
    broadcast_lexicon = sc.broadcast(lexicon)

    def train_partition(
        local_weights: AdaGradWeights, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk in iter_text_chunks(batches):
            keys, offsets = hash_tokens(chunk["text"].to_pylist())
            softmax.learn(
                local_weights,
                broadcast_lexicon.value.look_up(keys)[0],
                offsets,
                settings.rate,
                settings.damping,
            )

    n_cores = sc.defaultParallelism
    target_tasks = lexicon.tokens // (settings.mixes * weights.values.size)
    n_tasks = min(max(target_tasks, n_cores), _MAX_TASKS_PER_CORE * n_cores)
    for round_index in range(settings.mixes):
        texts_df = docs.filter(
            pmod(xxhash64("text"), lit(settings.mixes)) == round_index
        ).select(sanitize_text())
        run_training_round(weights, texts_df.coalesce(n_tasks), train_partition)
    broadcast_lexicon.destroy()
    return LanguageModel(counts_df, lexicon, softmax, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    Both scores are log10 probabilities of the full text. For ``base_score``, a token seen c times among N training
    tokens, V of them distinct, has probability (c + 0.5) / (N + 0.5 (V + 1)); it is known if c > 0. A null or empty
    text counts as one EOS token. Rows are scored independently, even if their IDs are null or duplicated.

    Only tokens missing from the broadcast table are shuffled, to join them with their counts.
    """
    lexicon, softmax = model.lexicon, model.softmax
    broadcast_model = docs.sparkSession.sparkContext.broadcast((lexicon, model.weights))

    def compute_partial_scores(texts: list[str]) -> Columns:
        local_lexicon, weights = broadcast_model.value
        keys, offsets = hash_tokens(texts)
        output_ids, counts = local_lexicon.look_up(keys)
        is_common = counts > 0
        log_prob_per_mass = softmax.log_probabilities(
            weights, output_ids, offsets
        ) / math.log(10) - np.log10(local_lexicon.masses[output_ids])
        token_metrics = (
            is_common.astype(np.int64),
            np.log10(counts + SMOOTHING) * is_common,
            log_prob_per_mass,
        )
        rare_indices = np.flatnonzero(~is_common)
        rare_keys = to_list_array(
            keys[rare_indices], np.searchsorted(rare_indices, offsets)
        )
        return (
            np.diff(offsets),
            *(reduce_lists(np.add, values, offsets) for values in token_metrics),
            rare_keys,
        )

    schema = "n_tokens long, n_common long, common_counts double, per_mass double, rare array<long>"
    partial_scores_df = with_computed_columns(
        docs.select("doc_id", "text"), [sanitize_text()], compute_partial_scores, schema
    ).drop("text")
    with temporary_table(
        partial_scores_df.withColumn("row", monotonically_increasing_id()), "scores"
    ) as scores_df:
        rare_by_row = (
            scores_df.select("row", explode("rare").alias("key"))
            .join(model.counts, "key", "left")
            .groupBy("row")
        )
        log_count = log10(coalesce("count", lit(0)) + SMOOTHING)
        rare_by_row = rare_by_row.agg(
            count("count").alias("n_rare"), F.sum(log_count).alias("rare_counts")
        )
        log_count_sum = col("common_counts") + coalesce("rare_counts", lit(0.0))
        log_total = math.log10(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1))
        return checkpoint_df(
            scores_df.join(rare_by_row, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
                (log_count_sum - col("n_tokens") * log_total).alias("base_score"),
                (log_count_sum + col("per_mass")).alias("score"),
            )
        )
