"""Test chain marginals against brute-force enumeration and the tagger on held-out texts. The insults are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pytest

from clickloom.llm.toxicity.chain import START_TAG, compute_pair_marginals
from clickloom.llm.toxicity.scoring import (
    ToxicityModel,
    train_toxicity_model,
    score_toxicity,
)
from clickloom.llm.toxicity.tagger import SPANS_SCHEMA, TaggerSettings, train_tagger
from tests.llm.support import documents, generate_text, table, add_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = [
    "blorf",
    "Grüznak",
    *(f"zixxle{ending}" for ending in ("s", "d", "head", "face", "ry", "ish")),
]
SMALL_SETTINGS = TaggerSettings(feature_bits=18, step_bytes=2**12)


def generate_toxic_text(seed, insults=INSULTS):
    rng = Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.sample(insults, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(400)
    ]
    duplicates = [f"{generate_toxic_text(0)} innocent bystander"] * 30
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(430)]
    dirty_labels_df = table(
        spark, LABEL_SCHEMA, [*labels, (0, 0), (1, None), (None, 1), (430, 1), (999, 1)]
    )
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, *duplicates, None]), "toxic", "spans"
    )
    return train_toxicity_model(
        docs_df,
        add_conflicting_columns(dirty_labels_df, "text"),
        settings=SMALL_SETTINGS,
    )


@pytest.mark.parametrize("firsts", [[0], [0, 1, 4], [0, 6]])
def test_marginals_match_brute_force_enumeration(firsts):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=7) * 3
    transitions = rng.normal(size=(3, 2))
    pair_weights = np.zeros((2, 2, 7))
    for tags in product((0, 1), repeat=7):
        prev_tags = [
            START_TAG if position in firsts else tags[position - 1]
            for position in range(7)
        ]
        pair_weights[np.roll(tags, 1), tags, range(7)] += np.exp(
            scores @ tags + transitions[prev_tags, tags].sum()
        )
    actual = compute_pair_marginals(scores, transitions, np.array(firsts))
    expected = pair_weights / pair_weights.sum((0, 1))
    assert actual[:, :, 1:] == pytest.approx(expected[:, :, 1:]) and actual.sum(
        0
    ) == pytest.approx(expected.sum(0))


def test_marginals_stay_finite_for_long_chain_with_extreme_scores():
    scores = np.tile([1e4, -1e4, -1e4], 100_000)
    assert (
        compute_pair_marginals(scores, np.ones((3, 2)), np.array([0]))[:, 1]
        .sum(0)
        .round()
        .tolist()
        == [1, 0, 0] * 100_000
    )


def test_classifies_held_out_documents(model):
    toxic_scores, _ = model.judge(
        [generate_toxic_text(seed) for seed in range(1000, 1050)]
    )
    clean_scores, _ = model.judge(
        [generate_text(seed, 60) for seed in range(1000, 1050)]
    )
    assert toxic_scores.min() >= 0.5 > clean_scores.max()


def test_generalizes_to_unseen_word_forms_without_overfitting_to_duplicates(model):
    scores, _ = model.judge(
        [
            generate_toxic_text(1, ["zixxlebrain", "Zixxlewit"]),
            f"{generate_text(1, 60)} innocent bystander",
        ]
    )
    assert scores[0] >= 0.5 > scores[1]


def test_learns_toxic_phrases_of_benign_words_from_labeled_spans(spark):
    prefixes = [generate_text(seed, 3) for seed in range(99)]
    rows = [
        (
            f"{prefix} go boil yourself {generate_text(prefix, 9)}",
            [(len(prefix) + 1, len(prefix) + 17)],
        )
        for prefix in prefixes
    ]
    examples_df = table(
        spark,
        f"text string, spans {SPANS_SCHEMA}",
        [*rows, (generate_text(0, 500), None), (None, [(0, 5)])],
    )
    _, spans = ToxicityModel(
        train_tagger(examples_df.coalesce(1), SMALL_SETTINGS)
    ).judge(["kalo mi, go boil yourself! tu"])
    assert spans.to_pylist() == [[{"start": 9, "end": 25}]]


def test_scores_and_span_offsets_for_edge_case_rows(spark, model):
    toxic_text = "😀 kalo GRÜZNAK, mitu ka blorf"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(0, 60_000)),
        (5, toxic_text),
        (5, toxic_text),
        (None, toxic_text),
    ]
    scored = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "toxicity", "toxic_spans"),
        model,
    ).collect()
    assert [row.toxicity for row in scored[:3]] == [0, 0, 0]
    assert [row.toxicity >= 0.5 for row in scored[3:]] == [False, True, True, True]
    span_texts = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in scored
    ]
    assert span_texts == [[]] * 4 + [["GRÜZNAK", "blorf"]] * 3


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    untrained_model = train_toxicity_model(
        documents(spark, []), table(spark, LABEL_SCHEMA), settings=SMALL_SETTINGS
    )
    assert untrained_model.judge([generate_toxic_text(0)])[0][0] < 0.01
