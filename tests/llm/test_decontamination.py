"""Tests that decontamination flags copies and slot-value variants of benchmark items, but not merely similar text."""

from clickloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from clickloom.operators import joins
from tests.llm.support import documents, generate_text, table, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted

QUESTION_TEMPLATE = (
    "{0} cycles {2} {4} to the market and {1} walks {3} {4} to the same stall. "
    "How much further than {1} has {0} travelled when they both get home again?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Maria", "Tom", 12, 3.5, "km")
SHORT_ITEM = "Name the largest moon of Saturn"
NUMERIC_ITEM = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"


def make_benchmark_df(spark, *extra_rows):
    return table(
        spark,
        "item_id long, text string",
        [
            (7, BENCHMARK_ITEM),
            (8, SHORT_ITEM),
            (9, NUMERIC_ITEM),
            (10, "yes"),
            *extra_rows,
        ],
    )


def test_flags_copies_and_consistent_variants(spark):
    cases = [
        (f"{generate_text(0, 50)} {BENCHMARK_ITEM} {generate_text(1, 50)}", (7, 0)),
        (BENCHMARK_ITEM.upper().replace(" ", " \n"), (7, 0)),
        (BENCHMARK_ITEM.lower(), (7, 0)),
        (QUESTION_TEMPLATE.format("Kenji", "Ola", "1,200", "seven", "miles"), (7, 5)),
        (
            BENCHMARK_ITEM.replace(
                "stall.", "stall, as every child in the village knows."
            ),
            (7, 0),
        ),
        (f"Quiz time. {SHORT_ITEM}!", (8, 0)),
        (NUMERIC_ITEM, (9, 0)),
        (
            QUESTION_TEMPLATE.format("Kenji", "Ola", 5, 4, "miles").replace(
                "has Kenji", "has Noor"
            ),
            None,
        ),
        (QUESTION_TEMPLATE.format("Ola", "Ola", 5, 4, "miles"), None),
        (
            "They went to the same stall. How much further than that could anybody go, yes?",
            None,
        ),
        (" ".join(str(number * number) for number in range(2, 40)), None),
        (generate_text(2, 500), None),
    ]
    flagged_df = flag_contaminated(
        documents(spark, [text for text, _ in cases]), make_benchmark_df(spark)
    )
    actual = [
        (row.item_id, row.changed_slots) if row.contaminated else None
        for row in flagged_df.sort("doc_id").collect()
    ]
    assert actual == [expected for _, expected in cases]
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop")
        if node in get_physical_plan(flagged_df)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, f"{generate_text(0, 60_000)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "item_id", "template", "start", "key", "contaminated"
    )
    benchmark_df = make_benchmark_df(
        spark, (6, BENCHMARK_ITEM), (6, BENCHMARK_ITEM), (11, None), (None, "")
    )
    flags = collect_sorted(
        flag_contaminated(docs_df, benchmark_df),
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
    )
    assert flags == [
        (1, 0, None, 0.0),
        (2, 0, None, 0.0),
        *[(doc_id, 2, 6, 1.0) for doc_id in (3, 3, 4, None)],
    ]
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        docs_df.filter("doc_id < 3")
    )


def test_finds_leaks_when_benchmark_exceeds_broadcast_threshold(spark, monkeypatch):
    docs_df = documents(spark, [BENCHMARK_ITEM, generate_text(0, 99), SHORT_ITEM])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert collect_sorted(
        find_leaks(docs_df, make_benchmark_df(spark)), "doc_id", "item_id"
    ) == [(0, 7), (2, 8)]


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert collect_sorted(
        flag_contaminated(
            documents(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark).limit(0)
        ),
        "contaminated",
    ) == [(False,)]
