"""Tests for stored tables and output directories: atomicity, concurrent writes and protection of external data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from clickloom.schemas import LONG, build_struct
from clickloom.sources.commit_log import COMMITS_DIR, CommitLog
from clickloom.sources.files import FileSystemClient, DirectoryAllocator
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import ConcurrentModificationError, Store, Table
from clickloom.sources.workspace import get_shared_dir, temporary_table
from tests.support import SimulatedCrash, make_df, stopping, write_table

NUMBER_SCHEMA = build_struct(n=LONG)
PARTITIONED_TABLE = Table(
    "tens", NUMBER_SCHEMA, lambda: (col("n") / 10).cast("int").cast("string")
)
UNPARTITIONED_TABLE = Table("other", NUMBER_SCHEMA)


def rows(store, *values):
    return make_df(store.spark, NUMBER_SCHEMA, [[value] for value in values])


def append(store, table, *values):
    with store.transaction() as transaction:
        transaction.append(table, rows(store, *values))


def drop(transaction, value):
    predicate = col("n") == value
    transaction.rewrite(
        PARTITIONED_TABLE,
        lambda df: df.filter(predicate),
        lambda df: df.filter(~predicate),
    )


def content(source, table=PARTITIONED_TABLE):
    return sorted(row.n for row in source.read(table).collect())


def test_multi_table_transaction_is_atomic(store):
    with pytest.raises(SimulatedCrash), store.transaction() as transaction:
        transaction.append(PARTITIONED_TABLE, rows(store, 1))
        raise SimulatedCrash
    with store.transaction() as transaction:
        transaction.append(PARTITIONED_TABLE, rows(store, 2))
        transaction.append(UNPARTITIONED_TABLE, rows(store, 3))
        assert (content(transaction), content(store)) == ([2], [])
    assert (content(store), content(store, UNPARTITIONED_TABLE)) == ([2], [3])
    assert len(store.unreferenced()) == 1


def test_rewrite_preserves_other_partitions_and_earlier_snapshots(store):
    append(store, PARTITIONED_TABLE, 1, 2, 11)
    before = store.snapshot()
    with store.transaction() as transaction:
        drop(transaction, 2)
    assert (content(before), content(store)) == ([1, 2, 11], [1, 11])
    assert (
        len(
            set(before.folders_of(PARTITIONED_TABLE))
            & set(store.snapshot().folders_of(PARTITIONED_TABLE))
        )
        == 1
    )


def test_noop_transaction_creates_no_commit(store):
    append(store, PARTITIONED_TABLE, 1)
    with store.transaction() as transaction:
        drop(transaction, 99)
        transaction.append(UNPARTITIONED_TABLE, rows(store))
    assert store.snapshot().version == 1


def test_rewrite_preserves_concurrent_appends(store):
    append(store, PARTITIONED_TABLE, 1, 2)
    with store.transaction() as transaction:
        drop(transaction, 2)
        append(store, PARTITIONED_TABLE, 3)
    assert content(store) == [1, 3]


@pytest.mark.parametrize(
    "change",
    [
        lambda transaction, value: drop(transaction, value),
        lambda transaction, value: transaction.overwrite(
            UNPARTITIONED_TABLE, rows(transaction.store, value)
        ),
        lambda transaction, value: transaction.marks.update(position=value),
    ],
    ids=["rewrite", "overwrite", "mark"],
)
def test_write_conflict_fails_later_commit(store, change):
    append(store, PARTITIONED_TABLE, 1, 2)
    with pytest.raises(
        ConcurrentModificationError
    ), store.transaction() as slow_transaction:
        change(slow_transaction, 1)
        with store.transaction() as fast_transaction:
            change(fast_transaction, 2)
    assert store.snapshot().version == 2


def test_concurrent_appends_lose_no_rows(spark, store):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda value: append(
                    Store(spark, store.root), PARTITIONED_TABLE, value
                ),
                range(16),
            )
        )
    assert content(store) == list(range(16))
    store.consolidate(PARTITIONED_TABLE)
    assert (content(store), len(store.snapshot().folders_of(PARTITIONED_TABLE))) == (
        list(range(16)),
        2,
    )


def test_rewrite_commits_despite_concurrent_compaction(store):
    append(store, PARTITIONED_TABLE, 1, 2)
    with store.transaction() as slow_transaction:
        drop(slow_transaction, 2)
        for value in (3, 4):
            append(store, PARTITIONED_TABLE, value)
            store.consolidate(PARTITIONED_TABLE)
        assert len(store.snapshot().folders_of(PARTITIONED_TABLE)) == 1
    assert content(store) == [1, 3, 4]


def test_compaction_skips_large_directories(store):
    append(store, UNPARTITIONED_TABLE, *range(5000))
    [large_dir] = store.snapshot().folders_of(UNPARTITIONED_TABLE)
    for value in (5000, 5001):
        append(store, UNPARTITIONED_TABLE, value)
    store.consolidate(
        UNPARTITIONED_TABLE, small_bytes=store.files.size(store.locate(large_dir))
    )
    data_dirs = store.snapshot().folders_of(UNPARTITIONED_TABLE)
    assert (
        content(store, UNPARTITIONED_TABLE),
        len(data_dirs),
        large_dir in data_dirs,
    ) == (list(range(5002)), 2, True)


def test_adopted_source_files_are_not_modified(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store, 100% 'odd'"))
    source = Path(
        write_table(
            tmp_path / "given data" / "numbers.parquet", NUMBER_SCHEMA, [[1], [2]]
        )
    )
    original = source.read_bytes()
    store.adopt(PARTITIONED_TABLE, str(source))
    for value in (2, 1):
        with store.transaction() as transaction:
            drop(transaction, value)
    assert (content(store), source.read_bytes()) == ([], original)
    with pytest.raises(ValueError, match="already exists"):
        store.adopt(PARTITIONED_TABLE, str(source))


def test_table_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="not a table name"):
        PARTITIONED_TABLE.named("../elsewhere")


def test_finds_latest_commit_at_every_log_length(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 20):
        assert commit_log.add(version, {"n": version})
        assert not commit_log.add(version, {})
        assert (
            CommitLog(spark, str(tmp_path)).latest()
            == commit_log.latest()
            == (version, {"n": version})
        )


def test_earlier_commits_can_be_removed(spark, tmp_path):
    root = tmp_path / "odd [name]*"
    for version in (1, 2, 3):
        CommitLog(spark, str(root)).add(version, {"n": version})
    (root / COMMITS_DIR / CommitLog.file_name(2)).unlink()
    assert CommitLog(spark, str(root)).latest() == (3, {"n": 3})


def test_output_is_replaced_only_after_successful_write(spark, store, tmp_path):
    output = OutputDirectory(spark, str(tmp_path / "output"))
    with pytest.raises(FileNotFoundError):
        output.current()
    output.replace_table(rows(store, 1))
    with pytest.raises(Exception, match="half way"):
        output.replace_table(
            spark.range(2).select(raise_error("half way").cast("long").alias("n"))
        )
    assert spark.read.parquet(output.current().path).first().n == 1
    output.replace_table(rows(store, 2))
    assert (
        output.current().number,
        spark.read.parquet(output.current().path).collect(),
    ) == (2, [(2,)])
    assert output.unreferenced() and output.current().path not in output.unreferenced()


def test_parquet_reader_finds_latest_version_at_stable_path(spark, store, tmp_path):
    output_path = str(tmp_path / "output")
    for value in (1, 2, 3):
        OutputDirectory(spark, output_path).replace_table(rows(store, value))
        assert spark.read.parquet(output_path).collect() == [(value,)]
    assert [
        spark.read.parquet(path).first().n
        for path in OutputDirectory(spark, output_path).unreferenced()
    ] == [1, 2]


@pytest.mark.parametrize("rename", [2, 3], ids=["before the swap", "within the swap"])
def test_output_recovers_from_crash_during_version_swap(spark, store, tmp_path, rename):
    output = OutputDirectory(spark, str(tmp_path / "output"))
    output.replace_table(rows(store, 1))
    with stopping(FileSystemClient, "rename_new", call=rename):
        output.replace_table(rows(store, 2))
    assert output.load(lambda version: spark.read.parquet(version.path).first().n) == 2
    output.replace_table(rows(store, 3))
    assert spark.read.parquet(output.root).collect() == [(3,)]


def test_load_retries_when_output_is_replaced_concurrently(spark, store, tmp_path):
    output = OutputDirectory(spark, str(tmp_path / "output"))
    output.replace_table(rows(store, 1))

    def read_during_replace(version):
        df = spark.read.parquet(version.path)
        if version.number == 1:
            output.replace_table(rows(store, 2))
        return df.first().n

    assert output.load(read_during_replace) == 2


def test_output_does_not_overwrite_external_data(spark, store, tmp_path):
    external_file = Path(
        write_table(tmp_path / "foreign" / "numbers.parquet", NUMBER_SCHEMA, [[1]])
    )
    with pytest.raises(FileExistsError):
        OutputDirectory(spark, str(external_file.parent)).replace_table(rows(store, 2))
    assert external_file.exists()


def test_allocator_deletes_only_its_own_directories(spark, tmp_path):
    allocator = DirectoryAllocator(spark)
    external_dir = tmp_path / "foreign"
    allocated_dir = Path(allocator.new(str(tmp_path), "own-"))
    allocated_dir.mkdir()
    external_dir.mkdir()
    assert not allocator.discard(str(external_dir)) and not allocator.discard(
        f"{allocated_dir}/.."
    )
    assert allocator.discard(str(allocated_dir))
    assert list(tmp_path.iterdir()) == [external_dir]


def test_temporary_table_is_cleaned_up_on_failure(store):
    with pytest.raises(SimulatedCrash), temporary_table(
        rows(store, 1), "numbers"
    ) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.first().n == 1 and all(file.exists() for file in files)
        raise SimulatedCrash
    assert not any(file.exists() for file in files)


def test_shared_dir_must_be_configured_on_cluster():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
