"""Tests comparing the versioned visit table with a dict-based reference implementation."""

from random import Random

import pyarrow.parquet as pq
import pytest

from clickloom.functions.epoch import DAY
from clickloom.jobs.visit_store import load_visits, upsert_visits
from clickloom.operators import joins, versions
from clickloom.operators.visit_log import UserSample
from clickloom.schemas import LINE, VISIT_CELL
from clickloom.sources.store import Store, Transaction
from clickloom.sources.text_files import stream_lines
from clickloom.streaming.ingest import ingest_visit_log
from clickloom.tables import VISIT_STORE
from tests.support import (
    T0,
    make_df,
    get_physical_plan,
    stopping,
    collect_sorted,
    unreadable,
    write_table,
)

ODD_UID_SAMPLE = UserSample(modulus=2, remainder=1)
MAX_VISITS_PER_USER = 6


def random_visits(seed, count, users=(1, 1, 1, 3, -1, 2)):
    rng = Random(seed)
    timestamps = [
        (T0 + day * DAY + second) * 1000 for day in range(3) for second in range(4)
    ]
    return [
        (rng.choice(users), rng.choice(timestamps), f"http://{rng.choice('abcя')}")
        for _ in range(count)
    ]


def to_log_lines(visits):
    return [f"{uid}\t{millis // 1000}\t{url}" for uid, millis, url in visits]


def make_log_df(spark, visits):
    return make_df(spark, LINE, [[line] for line in to_log_lines(visits)])


def reference_merge(stored_cells, new_visits, limit=MAX_VISITS_PER_USER):
    cells = {
        (uid, millis): url
        for uid, millis, url in stored_cells
        + sorted(visit for visit in new_visits if visit[0] % 2)
    }
    recency_rank = {
        key: sum(uid == key[0] and millis > key[1] for uid, millis in cells)
        for key in cells
    }
    return sorted(
        (*key, url) for key, url in cells.items() if recency_rank[key] < limit
    )


def read_cells(store):
    return collect_sorted(store.read(VISIT_STORE), *VISIT_CELL.names)


STORED_CELLS = reference_merge(random_visits(0, 60, users=(1, 3, 5)), [], limit=99)


@pytest.fixture
def filled(store, tmp_path):
    store.adopt(
        VISIT_STORE, write_table(tmp_path / "given.parquet", VISIT_CELL, STORED_CELLS)
    )
    return store


@pytest.fixture
def log_folder(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def deliver(log_dir, visits):
    (log_dir / f"{len(list(log_dir.iterdir()))}.tsv").write_text(
        "\n".join(to_log_lines(visits)), encoding="utf-8"
    )


def ingest(log_dir, store, run):
    ingest_visit_log(
        stream_lines(store.spark, str(log_dir)),
        store,
        run,
        ODD_UID_SAMPLE,
        MAX_VISITS_PER_USER,
    ).awaitTermination()


def test_load_overwrites_table(spark, filled):
    log = random_visits(1, 60)
    load_visits(make_log_df(spark, log), filled, ODD_UID_SAMPLE, MAX_VISITS_PER_USER)
    assert read_cells(filled) == reference_merge([], log)


def test_upserts_are_atomic_and_last_write_wins(spark, filled):
    first_log = random_visits(1, 30)
    second_log = random_visits(2, 30)
    with stopping(Transaction, "commit"):
        upsert_visits(
            make_log_df(spark, first_log), filled, ODD_UID_SAMPLE, MAX_VISITS_PER_USER
        )
    expected = STORED_CELLS
    for log in (first_log, first_log, second_log):
        assert read_cells(filled) == expected
        upsert_visits(
            make_log_df(spark, log), filled, ODD_UID_SAMPLE, MAX_VISITS_PER_USER
        )
        expected = reference_merge(expected, log)
    assert read_cells(filled) == expected


def test_upsert_rewrites_only_directories_with_superseded_cells(spark, store):
    load_visits(make_log_df(spark, STORED_CELLS), store, ODD_UID_SAMPLE)
    dirs_before = set(store.snapshot().folders_of(VISIT_STORE))
    upsert_visits(
        make_log_df(spark, [STORED_CELLS[0], (3, (T0 + 9 * DAY) * 1000, "http://new")]),
        store,
        ODD_UID_SAMPLE,
    )
    [rewritten_dir] = dirs_before - set(store.snapshot().folders_of(VISIT_STORE))
    assert collect_sorted(
        spark.read.parquet(store.locate(rewritten_dir)).select("uid").distinct()
    ) == [(1,)]


def test_stream_result_is_independent_of_batch_boundaries(
    spark, filled, run, log_folder
):
    log = random_visits(3, 60)
    for part in range(3):
        deliver(log_folder, log[part * 20 : part * 20 + 20])
        with stopping(Transaction, "commit", afterwards=part > 0):
            ingest(log_folder, filled, run)
        ingest(log_folder, filled, run)
        assert read_cells(filled) == reference_merge(
            STORED_CELLS, log[: part * 20 + 20]
        )


def test_streaming_ingest_matches_batch_upsert_after_load(
    spark, store, run, log_folder, tmp_path
):
    initial_visits = [(uid, millis, "http://я-old") for uid, millis, _ in STORED_CELLS]
    log = random_visits(4, 60)
    batch_store = Store(spark, str(tmp_path / "batch"))
    for target_store in (store, batch_store):
        load_visits(
            make_log_df(spark, initial_visits),
            target_store,
            ODD_UID_SAMPLE,
            MAX_VISITS_PER_USER,
        )
    upsert_visits(
        make_log_df(spark, log), batch_store, ODD_UID_SAMPLE, MAX_VISITS_PER_USER
    )
    for part in range(3):
        deliver(log_folder, log[part::3])
        ingest(log_folder, store, run)
    assert (
        read_cells(store)
        == read_cells(batch_store)
        == reference_merge(initial_visits, log)
    )


def test_small_batch_reads_only_affected_user_buckets(
    spark, store, run, log_folder, tmp_path
):
    load_visits(
        make_log_df(spark, STORED_CELLS), store, ODD_UID_SAMPLE, MAX_VISITS_PER_USER
    )
    visit = (3, (T0 + 9 * DAY) * 1000, "http://new")
    deliver(log_folder, [visit])
    files = (tmp_path / "store").rglob("*.parquet")
    with unreadable(
        *[
            file
            for file in files
            if 3 not in pq.ParquetFile(file).read()["uid"].to_pylist()
        ]
    ):
        ingest(log_folder, store, run)
    assert read_cells(store) == reference_merge(STORED_CELLS, [visit])


def test_files_are_sorted_by_user(spark, store, tmp_path):
    load_visits(
        make_log_df(spark, random_visits(5, 900, users=range(1, 400, 2))),
        store,
        ODD_UID_SAMPLE,
    )
    uids_per_file = [
        pq.ParquetFile(file).read()["uid"].to_pylist()
        for file in (tmp_path / "store").rglob("*.parquet")
    ]
    assert len(uids_per_file) > 1 and all(
        uids == sorted(uids) for uids in uids_per_file
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_version_limit_is_exact_for_skewed_key(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cell_counts = {1: 20_000, 2: 51, 3: 50, 4: 1}
    cells_df = make_df(
        spark,
        VISIT_CELL,
        [
            (uid, -age, "url")
            for uid, count in cell_counts.items()
            for age in range(count)
        ],
    )
    visible_df = versions.get_visible_cells(cells_df, 50)
    assert ("_salt" in get_physical_plan(visible_df)) == (broadcast_bytes == 0)
    assert collect_sorted(visible_df) == sorted(
        (uid, -age, "url")
        for uid, count in cell_counts.items()
        for age in range(min(count, 50))
    )


def test_as_of_read_excludes_cells_beyond_max_versions(spark):
    cells_df = make_df(spark, VISIT_CELL, [(1, millis, "url") for millis in range(10)])
    assert collect_sorted(
        versions.get_cells_as_of(cells_df, 6, versions=5, max_versions=6)
    ) == [(1, 1, 5, "url"), (1, 2, 4, "url")]


def test_user_sample_rejects_out_of_range_remainder():
    with pytest.raises(ValueError, match="remainder"):
        UserSample(modulus=16)
