"""Tests for the array, tokenization and training helpers against plain Python references."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from clickloom.llm.common.arrays import (
    lengths_to_offsets,
    reduce_lists,
    count_unique_per_list,
)
from clickloom.llm.common.counting import iter_partial_counts
from clickloom.llm.common.tasks import sanitize_text, with_computed_columns
from clickloom.llm.common.training import AdaGradWeights
from clickloom.llm.common.words import TokenizedTexts, spaced_alphabet


@given(st.lists(st.text("aAbé É\t\n\0\xa0😀")))
def test_token_offsets_and_hashes_match_regex_tokenization(texts):
    tokenized = TokenizedTexts(texts, spaced_alphabet())
    matches = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts]
    assert np.diff(tokenized.bounds).tolist() == list(map(len, matches))
    assert list(zip(*tokenized.offsets())) == [
        match.span() for text_matches in matches for match in text_matches
    ]
    normalized = [
        match[0].replace("A", "a") for text_matches in matches for match in text_matches
    ]
    assert (
        len(set(normalized))
        == len(set(tokenized.hashes()))
        == len(set(zip(normalized, tokenized.hashes())))
    )


@given(st.lists(st.lists(st.integers(0, 4))))
def test_computes_sums_and_value_counts_per_list(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, lists)), np.int64))
    assert reduce_lists(np.add, values, offsets).tolist() == list(map(sum, lists))
    distinct, counts, distinct_offsets = count_unique_per_list(values, offsets)
    for items, start, end in zip(lists, distinct_offsets, distinct_offsets[1:]):
        assert list(zip(distinct[start:end], counts[start:end])) == [
            (x, items.count(x)) for x in sorted(set(items))
        ]


@pytest.mark.parametrize("limit", [1, 20, 1000])
@pytest.mark.parametrize("weighted", [False, True])
def test_partial_counts_sum_to_totals(weighted, limit):
    rng = np.random.default_rng(0)
    batches = []
    expected = Counter()
    totals = Counter()
    for group, size in zip("abacbad", [30, 1, 0, 0, 50, 7, 2]):
        keys = rng.integers(-3, 3, size)
        weights = rng.choice([1, 1, 2, 2**31 - 1] if weighted else [1], size).astype(
            np.int32
        )
        batches.append(
            (group, keys.view(np.uint64), weights)
            if weighted
            else (group, keys.view(np.uint64))
        )
        for key, weight in zip(keys.tolist(), weights.tolist()):
            expected[group, key] += weight
    for group, keys, counts in iter_partial_counts(batches, limit):
        totals.update(
            {(group, key): count for key, count in zip(keys.tolist(), counts.tolist())}
        )
    assert totals == expected


def test_adagrad_step_accumulates_gradients_per_row():
    rng = np.random.default_rng(0)
    weights = AdaGradWeights(bits=4, width=3)
    row_indices = rng.integers(0, 4, (2, 99)) ** 2
    gradients = rng.normal(size=(99, 3)).astype(np.float32)
    sums = np.zeros((16, 3))
    np.add.at(sums, row_indices, gradients)
    weights.ascend(row_indices, gradients, rate=0.5, damping=2.0)
    assert weights.values == pytest.approx(
        0.5 * sums / np.sqrt(2 + (sums**2).sum(1, keepdims=True)), abs=1e-5
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        with_computed_columns(
            invalid_df, [sanitize_text()], lambda texts: [texts], "text string"
        )
        .first()
        .text
        == "a\ufffdb"
    )
