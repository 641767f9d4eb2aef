"""Transactional Parquet tables that support concurrent writers.

Spark writes every change to new directories, ``<table>/write=<id>/part=<value>``. A single commit file then lists
the directories that make up each table, together with the jobs' progress markers. Changes are therefore atomic
for readers, even across tables, and a job that stops before committing leaves the tables unchanged.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence, Set
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when
from pyspark.sql.types import StructType

from clickloom.sources.commit_log import COMMITS_DIR, CommitLog
from clickloom.sources.files import FileSystemClient, DirectoryAllocator
from clickloom.sources.literals import create_literal_df
from clickloom.sources.parquet import write_parquet
from clickloom.sources.views import refresh_views

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

SMALL_FOLDER_BYTES = 128 * 2**20

_WRITE_PREFIX = "write=w"


class ConcurrentModificationError(RuntimeError):
    """Another job committed a conflicting change first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and physical layout.

    ``partition`` returns each row's partition value, a plain string that names a subdirectory. Rows that are updated
    at different times belong in different partitions, because an update rewrites whole directories. ``order`` lists
    the columns by which ``clustered`` sorts each file. ``wanted`` is the partition filter; see ``narrowed_to``.
    """

    name: str
    schema: StructType
    partition: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()
    wanted: Callable[[str], bool] | None = None

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name)
            or self.name == COMMITS_DIR
        ):
            raise ValueError(f"not a table name: {self.name!r}")

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    def narrowed_to(self, partition_filter: Callable[[str], bool]) -> Table:
        """Return a copy that reads only partitions matching ``partition_filter``. The rest are pruned before listing.

        Adopted data is unpartitioned and always read, so callers must still filter the rows.
        """
        return replace(self, wanted=partition_filter)

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.partition() if self.partition else lit("all")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition value, so that each task does not write a small file to every partition.

        Spark splits a large partition across several tasks.
        """
        rebalanced_df = df.withColumn("part", self.part()).hint("rebalance", "part")
        return (
            rebalanced_df.sortWithinPartitions("part", *self.order)
            if self.order
            else rebalanced_df
        )


def is_adopted(folder: str) -> bool:
    """Return whether a path in the commit log refers to an adopted (external) file.

    Adopted files are listed individually by absolute URI; managed directories are relative to the store root.
    """
    return ":" in folder


def is_store_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a store's root, one of its tables, or one of a table's data directories."""
    fs = FileSystemClient(spark)
    segments = fs.qualified(path).split("/")
    candidate_roots = (
        "/".join(segments[:depth])
        for depth in range(max(len(segments) - 3, 3), len(segments) + 1)
    )
    return any(fs.exists(f"{root}/{COMMITS_DIR}") for root in candidate_roots)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/part=")[2]


def _normalize_file_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the form that its readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


class Store:
    """A set of tables that share a root directory and a commit log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = DirectoryAllocator(spark)
        self.root = self.files.qualified(root)
        self.log = CommitLog(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest commit."""
        return Snapshot(self, *self.log.latest())

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest commit. Use ``snapshot`` to read several tables at the same commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an exception."""
        transaction = Transaction(self, *self.log.latest())
        yield transaction
        transaction.commit()

    def adopt(self, table: Table, path: str) -> None:
        """Register the Parquet files currently at ``path`` as a new table. The files are never copied or modified."""
        with self.transaction() as transaction:
            transaction.adopt(table, path)

    def consolidate(self, table: Table, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact a table's small directories, such as those from streaming appends. Larger ones are not read.

        A concurrent transaction that modified the same directories still commits, reverting the compaction.
        """
        with self.transaction() as transaction:
            managed_paths = (
                path
                for path in transaction.folders_to_read(table)
                if not is_adopted(path)
            )
            small_paths = [
                path
                for path in managed_paths
                if self.files.size(self.locate(path)) < small_bytes
            ]
            partition_values = [
                _parse_partition_value(path) if table.partition else ""
                for path in small_paths
            ]
            path_counts = Counter(partition_values)
            if to_compact := {
                path
                for path, value in zip(small_paths, partition_values)
                if path_counts[value] > 1
            }:
                transaction.merged_table = table.name
                transaction.replace_folders(table, to_compact, table.clustered)

    def unreferenced(self) -> list[str]:
        """List the data directories not referenced by the latest commit: superseded or orphaned by failed jobs."""
        table_dirs = [
            f"{self.root}/{name}"
            for name in self.files.children(self.root)
            if name != COMMITS_DIR
        ]
        write_dirs = [
            f"{path}/{name}"
            for path in table_dirs
            for name in self.files.children(path, _WRITE_PREFIX)
        ]
        existing_paths = {
            f"{path}/{name}"
            for path in write_dirs
            for name in self.files.children(path, "part=")
        }
        referenced_paths = {
            self.locate(path)
            for paths in self.snapshot().folders.values()
            for path in paths
        }
        return sorted(existing_paths - referenced_paths)

    def locate(self, folder: str) -> str:
        """Resolve a path from the commit log to an absolute URI."""
        return folder if is_adopted(folder) else f"{self.root}/{folder}"


class Snapshot:
    """The tables and progress markers of a store as of one commit."""

    def __init__(self, store: Store, version: int, entry: dict[str, Any]) -> None:
        self.store = store
        self.version = version
        self.folders: dict[str, list[str]] = dict(entry.get("folders", {}))
        self.marks: dict[str, Any] = dict(entry.get("marks", {}))

    def folders_of(self, table: Table) -> list[str]:
        """Return a table's data paths, or an empty list if it was never written."""
        return self.folders.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read a table as of this snapshot. Later commits do not affect the result."""
        return self._scan(table, self.folders_to_read(table)).drop("_origin")

    def summarize(
        self, table: Table, condition: Column, *aggregates: Column
    ) -> dict[str, Row]:
        """Aggregate the rows matching ``condition`` by data path in one scan. Paths without matches are omitted."""
        paths = self.folders_to_read(table)
        rows = (
            self._scan(table, paths)
            .filter(condition)
            .groupBy("_origin")
            .agg(*aggregates)
            .collect()
            if paths
            else []
        )
        return {_normalize_file_uri(row["_origin"]): row for row in rows}

    def folders_to_read(self, table: Table) -> list[str]:
        """Return a table's data paths after partition pruning. Adopted files are always included."""
        paths = self.folders_of(table)
        partition_filter = table.wanted
        return (
            [
                path
                for path in paths
                if is_adopted(path) or partition_filter(_parse_partition_value(path))
            ]
            if partition_filter
            else paths
        )

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given data paths, adding each row's source path as ``_origin``."""
        spark = self.store.spark

        def read_with_origin(uris: Sequence[str], origin: Column) -> DataFrame:
            return (
                spark.read.schema(table.schema)
                .parquet(*uris)
                .select(*table.schema.names, origin.alias("_origin"))
            )

        adopted_paths = list(filter(is_adopted, paths))
        dfs = (
            [read_with_origin(adopted_paths, col("_metadata.file_path"))]
            if adopted_paths
            else []
        )
        if managed_paths := [
            self.store.locate(path) for path in paths if not is_adopted(path)
        ]:
            dfs.append(
                read_with_origin(
                    managed_paths,
                    substring_index(
                        substring_index("_metadata.file_path", "/", -4), "/", 3
                    ),
                )
            )
        return (
            reduce(lambda left, right: left.union(right), dfs)
            if dfs
            else create_literal_df(spark, table.schema)
        )


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after ``commit``."""

    def __init__(self, store: Store, version: int, entry: dict[str, Any]) -> None:
        super().__init__(store, version, entry)
        self.base = Snapshot(store, version, entry)
        self.merged_table: str | None = None
        self._claimed: set[str] = set()

    def claim(self, table: Table) -> None:
        """Make the commit fail on any concurrent change to the table, including appends."""
        self._claimed.add(table.name)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a new table; see ``Store.adopt``."""
        if table.name in self.folders:
            raise ValueError(f"table {table.name} already exists")
        if not self.store.files.exists(path):
            raise FileNotFoundError(path)
        files = sorted(
            map(
                _normalize_file_uri,
                self.store.spark.read.schema(table.schema).parquet(path).inputFiles(),
            )
        )
        if any(
            f"/{column}=" in file for file in files for column in table.schema.names
        ):
            raise ValueError(
                f"{path} keeps a column in its folder names; only plain Parquet files can be adopted"
            )
        self.claim(table)
        self.folders[table.name] = files

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, optionally prepared with ``Table.clustered``, to a table and return them as written."""
        partitioned_df = (
            df if "part" in df.columns else df.withColumn("part", table.part())
        )
        typed_df = partitioned_df.select(
            *[col(field.name).cast(field.dataType) for field in table.schema], "part"
        )
        return self._add(table, self._write(table, typed_df))

    def append_or_reject(
        self, table: Table, reject_table: Table, df: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Append valid rows to ``table`` and all others to ``reject_table`` in one pass. Return the valid rows."""
        table_cols = [col(field.name).cast(field.dataType) for field in table.schema]
        reject_only_cols = [
            name for name in reject_table.schema.names if name not in table.schema.names
        ]
        routed_df = df.select(
            *table_cols,
            *[
                when(is_valid, None).otherwise(col(name)).alias(name)
                for name in reject_only_cols
            ],
            when(is_valid, table.part()).otherwise("rejected").alias("part"),
        )
        paths = self._write(table, routed_df)
        self._add(
            reject_table,
            [path for path in paths if _parse_partition_value(path) == "rejected"],
        )
        return self._add(
            table,
            [path for path in paths if _parse_partition_value(path) != "rejected"],
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all rows of a table."""
        self.claim(table)
        self.folders[table.name] = []
        self.append(table, df)

    def rewrite(self, table: Table, affected: Transform, change: Transform) -> None:
        """Rewrite the data paths containing any row selected by ``affected``, applying ``change`` to all their rows."""
        paths = self.folders_to_read(table)
        affected_paths = (
            affected(self._scan(table, paths)).select("_origin").distinct().collect()
            if paths
            else []
        )
        self.replace_folders(
            table, {_normalize_file_uri(path) for (path,) in affected_paths}, change
        )

    def replace_folders(self, table: Table, paths: Set[str], change: Transform) -> None:
        """Replace the given data paths with the result of applying ``change`` to their rows."""
        self.folders[table.name] = [
            path for path in self.folders_of(table) if path not in paths
        ]
        self.append(table, change(self._scan(table, sorted(paths)).drop("_origin")))

    def commit(self) -> None:
        """Commit any pending changes, rebasing them onto concurrent commits."""
        changed_tables = {
            name
            for name, paths in self.folders.items()
            if paths != self.base.folders.get(name, [])
        }
        changed_marks = {
            key: value
            for key, value in self.marks.items()
            if value != self.base.marks.get(key)
        }
        while changed_tables or changed_marks:
            latest = self.store.snapshot()
            if any(
                latest.marks.get(key) != self.base.marks.get(key)
                for key in changed_marks
            ):
                raise ConcurrentModificationError(
                    f"another job has moved one of the marks {sorted(changed_marks)}"
                )
            rebased_paths = {
                name: self._rebased(name, latest)
                for name in changed_tables | self._claimed
            }
            entry = {
                "folders": latest.folders | rebased_paths,
                "marks": latest.marks | changed_marks,
                "merged": self.merged_table,
            }
            if self.store.log.add(latest.version + 1, entry):
                logger.info(
                    "Commit %d to %s changed %s",
                    latest.version + 1,
                    self.store.root,
                    sorted(changed_tables),
                )
                refresh_views(self.store.root)
                return

    def _rebased(self, table_name: str, latest: Snapshot) -> list[str]:
        base, ours, theirs = (
            set(snapshot.folders.get(table_name, []))
            for snapshot in (self.base, self, latest)
        )
        for candidate in self._equivalents(table_name, theirs, latest.version):
            if base - ours <= candidate and (
                table_name not in self._claimed or candidate == base
            ):
                return sorted((candidate - (base - ours)) | (ours - base))
        raise ConcurrentModificationError(
            f"another job has changed the table {table_name}"
        )

    def _equivalents(
        self, table_name: str, paths: Set[str], latest_version: int
    ) -> Iterator[Set[str]]:
        """Yield ``paths``, then the equivalent paths after reverting each compaction since this transaction began."""
        yield paths
        for version in range(latest_version, self.version, -1):
            if (entry := self.store.log.entry(version)).get("merged") == table_name:
                after = set(entry["folders"][table_name])
                before = set(self.store.log.entry(version - 1)["folders"][table_name])
                if after - before <= paths:
                    paths = (paths - (after - before)) | (before - after)
                    yield paths

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        path = self.store.files.new(f"{self.store.root}/{table.name}", _WRITE_PREFIX)
        write_parquet(df, path, "part")
        relative_path = path.removeprefix(f"{self.store.root}/")
        return [
            f"{relative_path}/{partition_dir}"
            for partition_dir in self.store.files.children(path, "part=")
        ]

    def _add(self, table: Table, paths: list[str]) -> DataFrame:
        self.folders[table.name] = self.folders_of(table) + paths
        return self._scan(table, paths).drop("_origin")
