"""Roll up closed hours from the raw event table into the hourly table.

Each job computes the cutoff from a single snapshot and commits the hourly rows and raw-row soft deletes
atomically. An interrupted run leaves both tables unchanged. Concurrently ingested events are written to
directories outside the snapshot, so they stay live until the next run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from clickloom.functions.epoch import HOUR, hour_start, timestamp_literal
from clickloom.operators.events import is_clean, is_live
from clickloom.operators.hourly import (
    find_cutoff,
    is_before_cutoff,
    mark_deleted,
    aggregate_active_hours,
    roll_up,
)
from clickloom.operators.joins import Lookup
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Snapshot, Store, Table, Transaction, is_adopted
from clickloom.tables import HOURLY_ARCHIVE, RAW_EVENTS, deleted_partition, live_rows

logger = logging.getLogger(__name__)


class CompactionBacklog:
    """A raw table's ``cutoff`` and the directories with live rows before it, computed in a single scan.

    The cutoff is computed over all rows and is ``None`` for an empty table. A rollup never soft-deletes the latest
    row, so later runs use the saved cutoff as an upper bound for deleted rows and scan only the live partitions.
    """

    def __init__(self, transaction: Transaction, raw: Table) -> None:
        self._transaction, self._raw = transaction, raw
        previous_cutoff = transaction.marks.get(_cutoff_marker_key(raw))
        not_deleted = col("is_deleted") != 1
        # The predicate lets the Parquet scan skip adopted files that contain only deleted rows.
        scan_scope = (
            (raw, lit(True))
            if previous_cutoff is None
            else (raw.narrowed_to(live_rows), not_deleted)
        )
        self._folders = transaction.summarize(
            *scan_scope,
            hour_start(F.max("ts")).alias("newest"),
            hour_start(F.min(when(not_deleted, col("ts")))).alias("oldest_unmarked"),
            hour_start(F.min(when(is_live() & is_clean(), col("ts")))).alias(
                "oldest_countable"
            ),
        )
        hours = [previous_cutoff, *(stats.newest for stats in self._folders.values())]
        self.cutoff: int | None = max(
            (hour for hour in hours if hour is not None), default=None
        )

    def has_countable_rows(self) -> bool:
        """Return whether ``countable_rows`` is non-empty."""
        return bool(self._reaching_back("oldest_countable"))

    def countable_rows(self) -> DataFrame:
        """Return the live, clean rows in closed hours."""
        live_events = self._transaction.read(self._raw.narrowed_to(live_rows))
        return live_events.filter(
            is_before_cutoff(self.cutoff) & is_live() & is_clean()
        )

    def mark_closed_hours(self) -> None:
        """Soft-delete all rows before the cutoff, rewriting only the affected directories."""
        if directories := self._reaching_back("oldest_unmarked"):
            is_closed = is_before_cutoff(self.cutoff)
            self._transaction.replace_folders(
                self._raw, directories, lambda events: mark_deleted(events, is_closed)
            )
            self._transaction.marks[_cutoff_marker_key(self._raw)] = self.cutoff

    def _reaching_back(self, min_hour_col: str) -> set[str]:
        return {
            name
            for name, stats in self._folders.items()
            if stats[min_hour_col] not in (None, self.cutoff)
        }


def compact(
    store: Store, raw: Table = RAW_EVENTS, hourly: Table = HOURLY_ARCHIVE
) -> int | None:
    """Append KPIs for the live, clean rows in closed hours, soft-delete those hours' rows and return the cutoff.

    Late events for an already rolled-up hour produce an additional hourly row. After the first run only the live
    partitions are read, so the cost does not grow with the history retained in the raw table.
    """
    with store.transaction() as transaction:
        return stage_compaction(transaction, raw, hourly)


def stage_compaction(
    transaction: Transaction, raw: Table = RAW_EVENTS, hourly: Table = HOURLY_ARCHIVE
) -> int | None:
    """Stage the changes for ``compact`` in the caller's transaction and return the cutoff."""
    backlog = CompactionBacklog(transaction, raw)
    if not backlog.has_countable_rows():
        logger.info("Nothing to roll up before the cut-off %s", backlog.cutoff)
        return backlog.cutoff
    new_row_count = transaction.append(
        hourly, roll_up(backlog.countable_rows())
    ).count()
    backlog.mark_closed_hours()
    transaction.marks[_rollup_count_marker_key(hourly)] = (
        get_rollup_row_count(transaction, hourly) + new_row_count
    )
    logger.info(
        "Made %d hourly rows before the cut-off %d", new_row_count, backlog.cutoff
    )
    return backlog.cutoff


def get_rollup_row_count(snapshot: Snapshot, hourly: Table = HOURLY_ARCHIVE) -> int:
    """Return the number of rows appended to the hourly table across all ``compact`` runs."""
    return snapshot.marks.get(_rollup_count_marker_key(hourly), 0)


def recompute_hours(
    store: Store, raw: Table = RAW_EVENTS, hourly: Table = HOURLY_ARCHIVE
) -> None:
    """Upsert one row per closed hour with new events, recomputed from all of that hour's clean rows.

    Unlike ``compact``, this keeps distinct counts exact when events arrive late, but it needs the soft-deleted rows:
    do not purge a table maintained this way. Deleted-row partitions are read only for the affected days.
    """
    with store.transaction() as transaction:
        backlog = CompactionBacklog(transaction, raw)
        hour = hour_start("ts").alias("ts_start")
        if backlog.has_countable_rows():
            affected_hours = Lookup(
                backlog.countable_rows().select(hour).distinct(), "ts_start"
            )
            range_aggs = (
                F.min("ts_start"),
                F.max("ts_start") + HOUR,
                collect_set(deleted_partition(col("ts_start"))),
            )
            start, end, days = affected_hours.rows.agg(*range_aggs).first()
            pruned_df = transaction.read(
                raw.narrowed_to(
                    lambda partition: live_rows(partition) or partition in days
                )
            )
            events = pruned_df.filter(
                (col("ts") >= timestamp_literal(start))
                & is_before_cutoff(end)
                & is_clean()
            ).select("*", hour)
            recomputed_df = aggregate_active_hours(
                affected_hours.join_to(
                    events, spread_by=["ts", "page_view_id"], how="semi"
                )
            )
            unchanged_df = affected_hours.join_to(
                transaction.read(hourly), spread_by=["revenue"], how="anti"
            )
            transaction.overwrite(hourly, unchanged_df.unionByName(recomputed_df))
        backlog.mark_closed_hours()


def rebuild_hourly(raw_events: DataFrame, output: OutputDirectory) -> DataFrame:
    """Overwrite ``output`` with the rollup of all clean rows in closed hours, including soft-deleted rows."""
    return output.replace_table(
        roll_up(
            raw_events.filter(is_before_cutoff(find_cutoff(raw_events)) & is_clean())
        )
    )


def soft_delete(
    store: Store, raw: Table = RAW_EVENTS, cutoff: int | None = None
) -> None:
    """Soft-delete all rows before ``cutoff``, including flagged rows. Defaults to all closed hours.

    No rollup is performed, so the deleted rows no longer count toward the served totals.
    """
    with store.transaction() as transaction:
        if cutoff is None:
            CompactionBacklog(transaction, raw).mark_closed_hours()
        else:
            # This may soft-delete the latest row, so the next rollup must rescan the deleted rows.
            transaction.marks[_cutoff_marker_key(raw)] = None
            stage_soft_delete(transaction, raw, is_before_cutoff(cutoff))


def stage_soft_delete(transaction: Transaction, raw: Table, condition: Column) -> None:
    """Soft-delete the rows matching ``condition``, rewriting only the affected directories."""
    transaction.rewrite(
        raw.narrowed_to(live_rows),
        affected=lambda events: events.filter(condition & (col("is_deleted") != 1)),
        change=lambda events: mark_deleted(events, condition),
    )


def purge(store: Store, raw: Table = RAW_EVENTS) -> list[str]:
    """Permanently remove soft-deleted rows from the raw table and reclaim the space this run used for them.

    Files from earlier runs are never deleted here. Their directories are returned for separate retention cleanup.
    """
    is_deleted = col("is_deleted") == 1
    with store.transaction() as transaction:
        transaction.rewrite(
            raw.narrowed_to(lambda partition: not live_rows(partition)),
            affected=lambda events: events.filter(is_deleted),
            change=lambda events: events.filter(~is_deleted),
        )
    dropped_dirs = set(transaction.base.folders_of(raw)) - set(
        transaction.folders_of(raw)
    )
    remaining_paths = []
    for path in sorted(
        store.locate(directory)
        for directory in dropped_dirs
        if not is_adopted(directory)
    ):
        if not store.files.discard(path):
            remaining_paths.append(path)
    return remaining_paths


def _cutoff_marker_key(raw: Table) -> str:
    return f"{raw.name}.cutoff"


def _rollup_count_marker_key(hourly: Table) -> str:
    return f"{hourly.name}.rolled_up_rows"
