"""Tests for language identification filters: held-out accuracy, false positive correction and edge cases."""

from collections import Counter, defaultdict
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex

from clickloom.llm import language_id
from clickloom.llm.common.arrays import GOLDEN_GAMMA, mix64
from clickloom.llm.language_id import (
    FilterSettings,
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted

EXAMPLE_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (language, generate_text(seed, 200, language))
    for language in SYLLABLES
    for seed in range(10)
]

# Synthetic texts covering no words, unusual separators, mixed case, combining marks, non-Latin scripts and long words.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "12 + 3",
    "a",
    " Kalo,kalo\0KALO1ka_lo ",
    "Über\xa0über—ÜBER😀ber",
    "İ e\u0301 \u0301 𐐀𐐨",
    "山川。川山" * 30,
    "mi" * 200,
]


def reference_ngram_counts(text, orders):
    """Count the character n-grams within each lowercased, space-padded word."""
    ngram_counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text or ""):
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        ngram_counts.update(
            padded[start : start + order]
            for order in orders
            for start in range(len(padded) - order + 1)
        )
    del ngram_counts[" "]
    return ngram_counts


def reference_hash_slots(ngram, settings):
    key = 0
    for char_hash in mix64(
        np.array([ord(letter) + 1 for letter in ngram.replace(" ", "\0")])
    ).tolist():
        key = key * int(GOLDEN_GAMMA) + char_hash
    keys = (
        key * int(GOLDEN_GAMMA) ** (probe + 1) % 2**64
        for probe in range(settings.probes)
    )
    return [key >> (64 - settings.slot_bits) for key in keys]


@pytest.fixture(scope="module")
def filters(spark):
    noisy_rows = [
        ("aa", generate_text(99, 20, "bb")),
        (None, "unlabelled"),
        ("aa", None),
        ("digits", "123"),
    ]
    return train_language_filters(
        add_conflicting_columns(
            table(spark, EXAMPLE_SCHEMA, TRAINING_ROWS + noisy_rows), "gram", "n"
        )
    )


def test_identifies_short_held_out_texts(filters):
    held_out = [
        (language, generate_text(seed, 3, language).upper())
        for language in SYLLABLES
        for seed in range(100, 150)
    ]
    predictions, scores = filters.predict([text for _, text in held_out])
    assert predictions == [language for language, _ in held_out] and scores.min() > 0.8
    assert sorted(filters.languages) == sorted(SYLLABLES)


def test_mixed_text_gets_dominant_language_with_lower_score(filters):
    [prediction], [score] = filters.predict(
        [f"{generate_text(0, 300, 'aa')} {generate_text(0, 700, 'cc')}"]
    )
    assert prediction == "cc" and score == pytest.approx(0.7, abs=0.05)


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rng = Random(0)

    def generate_words(alphabet, num_words):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))

    rows = [
        ("rich", generate_words("abcdefghij", 90)),
        ("poor", generate_words("xy", 90)),
    ]
    saturated_filters = train_language_filters(
        table(spark, EXAMPLE_SCHEMA, rows), FilterSettings(slot_bits=10, probes=1)
    )
    assert (
        saturated_filters.false_rates[saturated_filters.languages.index("rich")] > 0.5
    )
    predictions, scores = saturated_filters.predict(
        [f"{generate_words('αβγδεζηθικλμνξοπ', 700)} {generate_words('xy', 300)}"]
    )
    assert predictions == ["poor"] and scores[0] == pytest.approx(0.3, abs=0.05)


def test_supports_more_than_eight_languages(spark):
    rows = [(f"l{i:02d}", chr(0x4E00 + i) * 5) for i in range(20)]
    trained_filters = train_language_filters(
        table(spark, EXAMPLE_SCHEMA, rows), FilterSettings(slot_bits=12)
    )
    assert trained_filters.predict([text for _, text in rows])[0] == [
        language for language, _ in rows
    ]
    assert trained_filters.predict(["unknown to all, so they tie"])[0] == ["l00"]


@pytest.mark.parametrize("orders", [(2, 3, 4), (1, 5)])
def test_trained_filters_match_reference_implementation(spark, orders):
    edge_case_rows = [
        (language, text)
        for language in ("aa", "bb", "bb", None)
        for text in [None, *EDGE_CASE_TEXTS]
    ]
    rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS[:3],
        *edge_case_rows,
        ("cc", generate_text(0, 20_000, "aa") + generate_text(0, 20_000, "bb")),
    ]
    settings = FilterSettings(orders, slot_bits=16, min_frequency=1e-4)
    counts = defaultdict(Counter)
    for language, text in rows:
        if language:
            counts[language] += reference_ngram_counts(text, orders)
    totals = {
        language: ngram_counts.total() for language, ngram_counts in counts.items()
    }
    languages = sorted(totals, key=totals.get, reverse=True)
    expected = np.zeros(2**settings.slot_bits, np.uint8)
    for bit, language in enumerate(languages):
        for ngram, count in counts[language].items():
            max_frequency = max(
                counts[other][ngram] / totals[other] for other in languages
            )
            if count / totals[language] >= max(
                settings.min_frequency, settings.min_share * max_frequency
            ):
                expected[reference_hash_slots(ngram, settings)] |= 1 << bit
    trained_filters = train_language_filters(
        table(spark, EXAMPLE_SCHEMA, rows), settings
    )
    assert trained_filters.languages == languages and np.array_equal(
        trained_filters.planes, [expected]
    )


def test_training_hashes_repeated_word_once():
    batch = pa.record_batch({"lang": ["aa"] * 50, "text": ["Kalo kalo, KALO."] * 50})
    weights = np.concatenate(
        [
            weights
            for _, _, weights in language_id._iter_weighted_ngrams([batch], (2, 3, 4))
        ]
    )
    assert weights.tolist() == [150] * reference_ngram_counts("kalo", (2, 3, 4)).total()


@pytest.mark.parametrize("orders", [(2, 3, 4), (1, 5)])
@pytest.mark.parametrize("languages", [3, 8, 11])
def test_language_shares_match_reference_implementation(orders, languages):
    rng = np.random.default_rng(0)
    settings = FilterSettings(orders, slot_bits=10, probes=2)
    bits = rng.random((languages, 2**settings.slot_bits)) < 0.8
    fp_rates = rng.random(languages) / 10
    filters = LanguageFilters(
        settings,
        list("abcdefghijk"[:languages]),
        np.packbits(bits, 0, "little"),
        fp_rates,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_text(0, 20_000, language) for language in SYLLABLES),
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for text in texts:
        ngram_counts = reference_ngram_counts(text, orders)
        hits = sum(
            count * bits[:, reference_hash_slots(ngram, settings)].all(1)
            for ngram, count in ngram_counts.items()
        )
        expected.append(
            np.clip(
                (hits / max(ngram_counts.total(), 1) - fp_rates) / (1 - fp_rates), 0, 1
            )
        )
    assert np.array_equal(filters.shares(texts), expected)
    assert np.array_equal([filters.shares([text])[0] for text in texts], expected)


def test_scoring_probes_repeated_word_once(filters):
    def count_probed_hashes(texts):
        with mock.patch.object(
            language_id, "_slots", wraps=language_id._slots
        ) as slots_spy:
            filters.predict(texts)
        return sum(len(call.args[0]) for call in slots_spy.call_args_list)

    assert (
        count_probed_hashes(["Kalo kalo, KALO."] * 50)
        == count_probed_hashes(["kalo."])
        > 0
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = \u0301?"),
        (4, "kalo"),
        (4, "kalo"),
        (None, generate_text(0, 60_000, "bb")),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "lang", "lang_pred", "lang_score"
    )
    predictions = collect_sorted(
        identify_language(docs_df, filters), "doc_id", "lang_pred", "lang_score"
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "aa", "aa", "bb"]
    assert [row[2] for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 1], abs=0.01
    )


def test_handles_empty_inputs(spark, filters):
    assert identify_language(documents(spark, []), filters).collect() == []
    predictions_df = identify_language(
        documents(spark, ["text"]), train_language_filters(table(spark, EXAMPLE_SCHEMA))
    )
    assert collect_sorted(predictions_df, "lang_pred", "lang_score") == [("und", 0.0)]
