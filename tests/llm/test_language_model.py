"""Tests for the language model: probability normalization, learning from context and the unigram baseline."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from clickloom.llm.common.training import AdaGradWeights
from clickloom.llm.language_model.maxent import FactoredSoftmax
from clickloom.llm.language_model.model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import collect_sorted
from tests.test_retries import fail_first_attempt

SMALL_SETTINGS = ModelSettings(classes=8, row_bits=14, table_bits=10, damping=1.0)


def tokens(text):
    return [
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        None,
    ]


def generate_bracket_text(seed, num_pairs):
    """Generate text in which each `open<n>` is followed two tokens later by the matching `close<n>`."""
    rng = Random(seed)
    return " ".join(
        f"open{n} any{rng.randrange(9)} close{n}"
        for n in rng.choices(range(8), k=num_pairs)
    )


def test_output_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = AdaGradWeights(bits=8, width=4)
    weights.values[:] = rng.normal(size=weights.values.shape)
    softmax = FactoredSoftmax(
        rng.integers(0, 50, 16).astype(float), SMALL_SETTINGS.contexts
    )
    sequences = np.array([[3, 9, 3, output] for output in range(16)])
    log_probs = softmax.log_probabilities(
        weights, sequences.ravel(), np.arange(17) * 4
    ).reshape(sequences.shape)
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1, abs=1e-5)
    assert log_probs[:, :-1] == pytest.approx(np.tile(log_probs[0, :-1], (16, 1)))


def test_learns_skip_gram_features_with_task_retries(spark):
    train_df = fail_first_attempt(
        documents(
            spark, [generate_bracket_text(seed, 300) for seed in range(80)]
        ).coalesce(2)
    )
    held_out = generate_bracket_text(-1, 100)
    mismatched = re.sub(
        r"close(\d)", lambda match: f"close{(int(match[1]) + 1) % 8}", held_out
    )
    scores_df = score_documents(
        documents(spark, [held_out, mismatched]),
        train_language_model(train_df, SMALL_SETTINGS),
    )
    [(_, base_score, matched_score), (_, _, mismatched_score)] = collect_sorted(
        scores_df, "doc_id", "base_score", "score"
    )
    optimal_score = -100 * math.log10(8 * 9)
    assert (
        mismatched_score
        < base_score
        < 1.15 * optimal_score
        < matched_score
        < optimal_score
    )


def test_counts_and_baseline_match_reference_on_edge_case_rows(spark):
    train_texts = [
        generate_text(1, 5000),
        generate_text(2, 300, "bb").upper(),
        "twice",
        "twice",
        None,
        "",
    ]
    rows = [
        (1, None),
        (2, " \t"),
        *[(3, "TWICE\nÜ ü\xa0x")] * 2,
        (4, train_texts[1]),
        (None, generate_text(3, 60_000)),
    ]
    model = train_language_model(
        add_conflicting_columns(documents(spark, train_texts), "key", "count"),
        SMALL_SETTINGS,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.lexicon.tokens, model.lexicon.distinct) == (
        counts.total(),
        len(counts),
    )
    assert model.lexicon.masses.sum() == counts.total() + 0.5 * (
        len(counts) + SMALL_SETTINGS.classes**2 // 2
    )

    def compute_baseline(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(score),
        )

    scored_rows = collect_sorted(
        score_documents(
            add_conflicting_columns(documents(spark, rows), "row", "rare", "score"),
            model,
        )
    )
    assert [row[:4] for row in scored_rows] == [compute_baseline(*row) for row in rows]
    assert all(-math.inf < row[4] < 0 for row in scored_rows)


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []), SMALL_SETTINGS)
    assert score_documents(documents(spark, []), model).collect() == []
    [row] = score_documents(documents(spark, ["two words"]), model).collect()
    assert tuple(row) == (
        0,
        3,
        0,
        pytest.approx(0),
        pytest.approx(3 * math.log10(1 / 32)),
    )
