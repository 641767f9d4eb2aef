"""Groups of similar documents equal those of a comparison of all pairs."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from clickloom.llm.similarity import candidates, join, shingles
from clickloom.llm.similarity.components import connected_components
from clickloom.llm.similarity.join import drop_near_duplicates, group_near_duplicates
from clickloom.llm.similarity.shingles import JoinSettings
from clickloom.sources.workspace import ScratchSpace
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted
from tests.test_retries import fail_first_attempt


def brute_force_groups(texts, settings):
    def build_shingle_set(words):
        return {
            tuple(words[n : n + settings.width])
            for n in range(max(len(words) - settings.width + 1, bool(words)))
        }

    shingle_sets, groups = [build_shingle_set(text.split()) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and len(left_set & right_set) >= Fraction(
            str(settings.threshold)
        ) * len(left_set | right_set):
            min_group, max_group = sorted((groups[left_id], groups[right_id]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_set), group)
        for doc_id, (shingle_set, group) in enumerate(zip(shingle_sets, groups))
    ]


def test_groups_variants_chains_and_borderline_pairs_with_task_retries(spark):
    settings = JoinSettings(width=4, threshold=0.85)
    shared_prefix = generate_text(0, 90)
    vocabulary = [f"w{n}" for n in range(400)]
    variants = [
        replace_random_words(generate_text(base, 40 * base), seed, seed % 5)
        for base in (1, 3, 8)
        for seed in range(15)
    ]
    chain = [" ".join(vocabulary[start : start + 100]) for start in range(0, 200, 5)]
    borderline = [" ".join(vocabulary[::-1][:length]) for length in (103, 88, 75)]
    texts = [
        *variants,
        *chain,
        *borderline,
        *(f"{shared_prefix} {generate_text(seed, seed)}" for seed in range(1, 30)),
    ]
    Random(0).shuffle(texts)
    docs_df = fail_first_attempt(documents(spark, texts).coalesce(2))
    assert collect_sorted(
        group_near_duplicates(docs_df, settings)
    ) == brute_force_groups(texts, settings)


def test_groups_are_exact_with_hot_shingles_small_tiles_and_low_candidate_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_COUNT", 90)
    monkeypatch.setattr(candidates, "TILE_SETS", 9)
    monkeypatch.setattr(join, "_FIRST_ALLOWANCE", 1)
    rng = Random(1)
    settings = JoinSettings(width=1, threshold=0.7, fragments=3)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(300)
    ]
    expected = brute_force_groups(texts, settings)
    assert 100 < len({group for _, _, group in expected}) < 250
    assert (
        collect_sorted(group_near_duplicates(documents(spark, texts), settings))
        == expected
    )


def test_candidate_pairs_stay_linear_for_large_near_duplicate_group(spark, monkeypatch):
    original_summed_overlaps = join.summed_overlaps
    pair_counts = []

    def summed_overlaps_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_summed_overlaps(pairs_df, *args)

    monkeypatch.setattr(join, "summed_overlaps", summed_overlaps_spy)
    groups_df = group_near_duplicates(
        documents(
            spark,
            [
                replace_random_words(generate_text(0, 150), seed, 1)
                for seed in range(2000)
            ],
        )
    )
    assert (
        collect_sorted(groups_df.groupBy("component_id").count()) == [(0, 2000)]
        and sum(pair_counts) < 4000
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, None),
        (2, " \n"),
        (2, " \n"),
        (3, "Two Words"),
        (4, "two\twords"),
        (None, "two words"),
    ]
    rows += [(5, "two Wörds"), (6, "TWO WÖRDS"), (6, "same id, other text")]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, replace_random_words(long_text, 0, 99)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "set_id", "component_id", "salt", "key", "stays"
    )
    expected_groups = [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 7),
        (None, 3),
    ]
    assert (
        collect_sorted(group_near_duplicates(docs_df), "doc_id", "component_id")
        == expected_groups
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(n,) for n in (1, 2, 3, 5, 6, 6, 7)]


def test_handles_empty_input(spark):
    groups_df = group_near_duplicates(documents(spark, []))
    assert (groups_df.columns, groups_df.collect()) == (
        ["doc_id", "n_shingles", "component_id"],
        [],
    )


def test_two_long_paths_form_two_connected_components(spark):
    edges_df = spark.range(0, 60, 1, 2).select("id", (col("id") + 2).alias("next"))
    with ScratchSpace() as scratch:
        assert collect_sorted(connected_components(edges_df, scratch)) == [
            (node, node % 2) for node in range(2, 62)
        ]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)
