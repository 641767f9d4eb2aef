"""Tests for the rollup jobs and the view over their tables, covering late data, retries and interruptions."""

import json
from pathlib import Path

import pytest

from clickloom.functions.epoch import DAY, HOUR
from clickloom.jobs import compaction, nightly, serving
from clickloom.jobs.chain import refresh_totals
from clickloom.operators.hourly import reconcile_hours
from clickloom.plans.totals import compaction_under_live_ingest
from clickloom.schemas import HOURLY_KPIS, RAW_EVENT
from clickloom.sources.store import Snapshot, Store, Transaction
from clickloom.tables import (
    HOURLY_ARCHIVE,
    HOURLY_ARCHIVE_BY_RUN,
    NIGHTLY_RUNS,
    RAW_EVENTS,
)
from tests.support import (
    BUY,
    T0,
    make_click,
    make_event,
    make_df,
    stopping,
    collect_sorted,
    unreadable,
    write_table,
)

EVENTS = [
    make_event(-HOUR, party="before the first purchase"),
    make_event(0, BUY, 100, "a", "a1"),
    make_event(10, BUY, 50, "a", "a1"),
    make_event(20, party="b"),
    make_event(30, BUY, 999, detected_duplicate=1),
    make_event(HOUR, party="c"),
    make_event(3 * HOUR, BUY, 30, "a", "a1"),
    make_event(4 * HOUR, BUY, 7, "d", "d1"),
]
EXPECTED_HOURLY_ROWS = [
    (T0, T0 + HOUR, 150.0, 1, 1, 2, 0.5, 150.0),
    (T0 + HOUR, T0 + 2 * HOUR, 0.0, 0, 0, 1, 0.0, 0.0),
    (T0 + 2 * HOUR, T0 + 3 * HOUR, 0.0, 0, 0, 0, 0.0, 0.0),
    (T0 + 3 * HOUR, T0 + 4 * HOUR, 30.0, 1, 1, 1, 1.0, 30.0),
]


def insert(store, *events):
    with store.transaction() as transaction:
        transaction.append(RAW_EVENTS, make_df(store.spark, RAW_EVENTS.schema, events))


def marks(store):
    return [row.is_deleted for row in store.read(RAW_EVENTS).orderBy("ts").collect()]


def test_compaction_fills_purchase_range_and_soft_deletes_rows_before_cutoff(store):
    insert(store, *EVENTS)
    assert compaction.compact(store) == T0 + 4 * HOUR
    assert collect_sorted(store.read(HOURLY_ARCHIVE)) == EXPECTED_HOURLY_ROWS
    assert marks(store) == [1] * 7 + [0]


def test_compaction_writes_nothing_without_eligible_rows(store):
    insert(store, make_event(0, detected_corruption=1), make_event(HOUR))
    compaction.compact(store)
    assert (store.snapshot().version, store.unreferenced()) == (1, [])


@pytest.mark.parametrize(
    "job",
    [
        compaction.compact,
        compaction.recompute_hours,
        compaction.soft_delete,
        compaction.purge,
    ],
)
@pytest.mark.parametrize("step", ["replace_folders", "commit"])
def test_job_is_atomic_and_idempotent(store, job, step):
    insert(store, make_event(-2 * HOUR, is_deleted=1), *EVENTS)
    with stopping(Transaction, step):
        job(store)
    assert (marks(store), store.read(HOURLY_ARCHIVE).count()) == ([1] + [0] * 8, 0)
    job(store)
    job(store)
    assert store.snapshot().version == 2


def test_late_event_appends_hourly_row_and_recompute_merges_it(store):
    insert(store, *EVENTS)
    compaction.compact(store)
    insert(store, make_event(40, BUY, 5, "a", "a1"))
    compaction.compact(store)
    assert collect_sorted(store.read(HOURLY_ARCHIVE)) == [
        (T0, T0 + HOUR, 5.0, 1, 1, 1, 1.0, 5.0),
        *EXPECTED_HOURLY_ROWS,
    ]
    insert(store, make_event(50, BUY, 1, "b", "b1"))
    compaction.recompute_hours(store)
    assert collect_sorted(store.read(HOURLY_ARCHIVE)) == [
        (T0, T0 + HOUR, 156.0, 2, 2, 2, 1.0, 78.0),
        *EXPECTED_HOURLY_ROWS[1:],
    ]


def test_compacted_rows_are_not_rewritten_by_later_runs(store):
    insert(store, *EVENTS)
    compaction.compact(store)
    compacted_folders = [
        folder
        for folder in store.snapshot().folders_of(RAW_EVENTS)
        if "part=deleted" in folder
    ]
    assert [folder[-10:] for folder in compacted_folders] == [
        "2025-02-28",
        "2025-03-01",
    ]
    insert(store, make_event(5), make_event(9 * HOUR))
    compaction.compact(store)
    assert set(compacted_folders) <= set(store.snapshot().folders_of(RAW_EVENTS))


def test_later_runs_and_view_do_not_read_compacted_rows(spark, store, tmp_path):
    insert(store, *EVENTS)
    compaction.compact(store)
    [replaced_folder] = store.unreferenced()
    for file in [
        *tmp_path.rglob("part=deleted-*/*.parquet"),
        *Path(replaced_folder.removeprefix("file:")).glob("*.parquet"),
    ]:
        file.write_text("made unreadable for the test")
    insert(store, make_event(5 * HOUR, BUY, 13))
    assert compaction.compact(store) == T0 + 5 * HOUR
    assert serving.register_store_stats_view(store).first().revenue == 200


def test_compaction_scans_external_files_three_times_and_rewrites_only_affected_files(
    store, tmp_path, monkeypatch
):
    events_by_file = {
        "old": [make_event(-DAY, is_deleted=1)],
        "closed": EVENTS[:-1],
        "open": EVENTS[-1:],
    }
    for name, events in events_by_file.items():
        write_table(tmp_path / "given" / f"{name}.parquet", RAW_EVENT, events)
    store.adopt(RAW_EVENTS, str(tmp_path / "given"))
    original_scan, scanned_files = Snapshot._scan, []

    def scan_spy(snapshot, table, folders):
        scanned_files.append(
            [Path(folder).stem for folder in folders if "/given/" in folder]
        )
        return original_scan(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "_scan", scan_spy)
    compaction.compact(store)
    assert list(filter(None, scanned_files)) == [
        sorted(events_by_file),
        sorted(events_by_file),
        ["closed"],
    ]
    retained_files = [
        Path(folder).stem
        for folder in store.snapshot().folders_of(RAW_EVENTS)
        if "/given/" in folder
    ]
    assert (retained_files, collect_sorted(store.read(HOURLY_ARCHIVE))) == (
        ["old", "open"],
        EXPECTED_HOURLY_ROWS,
    )


def test_recompute_prunes_unaffected_daily_partitions(store, tmp_path):
    insert(store, *[make_event(day * DAY, BUY, 10) for day in range(4)])
    compaction.recompute_hours(store)
    insert(store, make_event(5, BUY, 1), make_event(2 * DAY + 5, BUY, 2))
    with unreadable(*tmp_path.rglob("part=deleted-2025-03-02/*.parquet")):
        compaction.recompute_hours(store)
    assert collect_sorted(store.read(HOURLY_ARCHIVE), "ts_start", "revenue") == [
        (T0, 11.0),
        (T0 + DAY, 10.0),
        (T0 + 2 * DAY, 12.0),
    ]


def test_catch_up_prunes_daily_partitions_before_last_cutoff(store, tmp_path):
    insert(store, make_event(0, BUY, 10), make_event(2 * DAY))
    nightly.catch_up(store)
    insert(store, make_event(5, BUY, 1, loaded=4 * DAY))
    with unreadable(*tmp_path.rglob("part=deleted-2025-03-01/*.parquet")):
        nightly.catch_up(store)
    assert collect_sorted(store.read(NIGHTLY_RUNS), "run_ts") == [
        (T0 + day * DAY,) for day in range(1, 6)
    ]
    assert collect_sorted(store.read(HOURLY_ARCHIVE_BY_RUN), "run_ts", "revenue") == [
        (T0 + 3 * DAY, 10.0),
        (T0 + 5 * DAY, 1.0),
    ]


def test_view_input_files_exclude_replaced_folders(spark, store):
    serving.register_store_stats_view(store)
    for hour in range(4):
        insert(store, make_event(hour * HOUR))
        compaction.compact(store)
        assert len(spark.table("stats_view").inputFiles()) == 1
    assert len(store.unreferenced()) == 3


def test_hourly_table_requests_return_current_rows(spark, store):
    def get_responses(fields, table=HOURLY_ARCHIVE.name):
        responses_df = serving.query_view(
            spark, fields, table, served=["stats_view", HOURLY_ARCHIVE.name]
        )
        return [
            json.loads(response)
            for (response,) in collect_sorted(responses_df, "answer")
        ]

    serving.register_store_stats_view(store)
    serving.register_table_view(store, HOURLY_ARCHIVE)
    assert get_responses("ts_start") == []
    insert(store, *EVENTS)
    compaction.compact(store)
    assert get_responses("visitors,ts_start") == [
        {"ts_start": row[0], "visitors": row[5]} for row in EXPECTED_HOURLY_ROWS
    ]
    assert get_responses("revenue", "stats_view") == [{"revenue": 187.0}]
    assert [list(response) for response in get_responses("visitors", "stats_view")] == [
        ["error"]
    ]


def test_cutoff_accounts_for_soft_deleted_rows(store):
    insert(store, make_event(0, BUY, 1), make_event(2 * HOUR, is_deleted=1))
    assert compaction.compact(store) == T0 + 2 * HOUR
    insert(store, make_event(HOUR))
    assert compaction.compact(store) == T0 + 2 * HOUR
    insert(store, make_event(7 * HOUR))
    compaction.soft_delete(store, cutoff=T0 + DAY)
    assert compaction.compact(store) == T0 + 7 * HOUR


def test_purge_deletes_own_files_and_preserves_totals(spark, store, tmp_path):
    insert(store, *EVENTS)
    compaction.compact(store)
    totals_before = serving.register_store_stats_view(store).first()
    assert compaction.purge(store) == []
    assert (marks(store), spark.table("stats_view").first()) == ([0], totals_before)
    assert not list(tmp_path.rglob("part=deleted-*"))


def test_purge_reports_files_from_earlier_runs_without_deleting_them(spark, store):
    insert(store, make_event(0, is_deleted=1), make_event(1))
    [folder] = compaction.purge(Store(spark, store.root))
    assert Path(folder.removeprefix("file:")).exists()
    assert (marks(store), store.unreferenced()) == ([0], [folder])


def test_reconciliation_accepts_late_rows_and_detects_duplicate_hour(spark, store):
    def get_mismatches():
        return collect_sorted(
            reconcile_hours(store.read(RAW_EVENTS), store.read(HOURLY_ARCHIVE)).filter(
                "difference != 0"
            )
        )

    for events in (EVENTS, [make_event(40, BUY, 5)]):
        insert(store, *events)
        compaction.compact(store)
    assert get_mismatches() == []
    with store.transaction() as transaction:
        transaction.append(
            HOURLY_ARCHIVE, make_df(spark, HOURLY_KPIS, EXPECTED_HOURLY_ROWS[:1])
        )
    assert get_mismatches() == [(T0, 5, 155, 3, 305.0, 150.0)]


def test_nightly_runs_resume_after_interruption(store):
    insert(store, *EVENTS, make_event(5, BUY, 9, loaded=3 * DAY), make_event(4 * DAY))
    with stopping(Transaction, "commit", call=2):
        nightly.catch_up(store, runs_per_pass=1)
    nightly.catch_up(store)
    nightly.catch_up(store)
    cutoffs = [T0 - HOUR] + [T0 + 4 * HOUR] * 4 + [T0 + 4 * DAY]
    assert collect_sorted(store.read(NIGHTLY_RUNS)) == [
        (T0 + day * DAY, cutoff) for day, cutoff in enumerate(cutoffs)
    ]
    initial_rows = [(T0 + DAY, row[0], row[2]) for row in EXPECTED_HOURLY_ROWS]
    later_rows = [(T0 + 4 * DAY, T0, 9.0), (T0 + 5 * DAY, T0 + 4 * HOUR, 7.0)]
    assert (
        collect_sorted(
            store.read(HOURLY_ARCHIVE_BY_RUN), "run_ts", "ts_start", "revenue"
        )
        == initial_rows + later_rows
    )


def test_nightly_runs_preserve_served_revenue(spark, store):
    insert(store, *EVENTS)
    revenue_before = serving.register_store_stats_view(store).first().revenue
    nightly.catch_up(store)
    assert spark.table("stats_view").first().revenue == revenue_before == 187


def test_view_reflects_commits_from_other_writers(spark, store, tmp_path):
    def get_totals():
        return tuple(spark.sql("SELECT revenue, purchases FROM stats_view").first())

    store.adopt(RAW_EVENTS, write_table(tmp_path / "given.parquet", RAW_EVENT, EVENTS))
    serving.register_store_stats_view(store)
    writer = Store(spark, store.root)
    with writer.transaction() as transaction:
        compaction.stage_compaction(transaction)
        assert get_totals() == (187.0, 2)
        insert(writer, make_event(1, BUY, 3, session="late"))
        assert get_totals() == (190.0, 3)
    assert get_totals() == (190.0, 4)


def test_view_can_be_registered_on_empty_store(spark, store):
    assert tuple(serving.register_store_stats_view(store).first()) == (0.0, 0, None)
    insert(store, make_event(0, BUY, 4))
    assert tuple(spark.table("stats_view").first()) == (4.0, 1, 4.0)


def test_requests_are_served_from_current_files(spark, tmp_path):
    write_table(tmp_path / "raw" / "1.parquet", RAW_EVENT, [make_event(0)])
    serving.register_parquet_stats_view(
        spark,
        str(tmp_path / "raw"),
        write_table(tmp_path / "hourly.parquet", HOURLY_KPIS, []),
    )
    assert json.loads(serving.answer(spark, "aov,purchases,aov", "stats_view")) == {
        "purchases": 0,
        "aov": None,
    }
    write_table(tmp_path / "raw" / "2.parquet", RAW_EVENT, [make_event(0, BUY, 8)])
    assert json.loads(serving.answer(spark, "revenue", "stats_view")) == {
        "revenue": 8.0
    }
    assert (
        "only ASCII"
        in json.loads(serving.answer(spark, "revenue; --", "stats_view"))["error"]
    )
    assert (
        "only table"
        in json.loads(serving.answer(spark, "revenue", "raw_events"))["error"]
    )


@pytest.mark.parametrize("commit", [1, 2], ids=["ingest", "roll-up"])
@pytest.mark.parametrize("afterwards", [False, True], ids=["before", "after"])
def test_interrupted_pipeline_resumes_with_same_result(
    store, feed, run, commit, afterwards
):
    feed.send(
        make_click(0, BUY, 10),
        make_click(2 * HOUR, BUY, 20),
        make_click(3 * HOUR, BUY, 30),
        "not JSON",
    )
    with stopping(Transaction, "commit", call=commit, afterwards=afterwards):
        refresh_totals(feed.topic, store, run.progress)
    assert collect_sorted(refresh_totals(feed.topic, store, run.progress)) == [
        (T0 + 3 * HOUR, 3, 1, 60.0, 3, 20.0)
    ]


def test_revenue_is_not_lost_or_double_counted_during_live_ingest(spark, any_data):
    rows = compaction_under_live_ingest(spark, any_data).collect()
    assert len(rows) == 5
    assert [row.revenue for row in rows] == [row.expected_revenue for row in rows]
