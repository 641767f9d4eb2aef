"""Reports on the raw event table and its hourly rollup. Jobs that modify tables run on working copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from clickloom.functions.epoch import HOUR, utc_day
from clickloom.jobs import compaction, nightly, referers
from clickloom.operators import hourly, quality
from clickloom.plans.work_area import JobContext
from clickloom.sources.dataset import Dataset
from clickloom.tables import HOURLY_ARCHIVE, HOURLY_ARCHIVE_BY_RUN, RAW_EVENTS

REFERER_RANGE_HOURS = 72


def latest_full_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff before which hours are closed and the number of rows pending rollup.

    The cutoff is the start of the latest event's hour. Non-deleted rows before it count as ``pending_rows``, and the
    rest as ``open_rows``. The cutoff is null for an empty table.
    """
    return hourly.get_rollup_status(Dataset(spark, data_dir).table("raw_events"))


def hourly_visitors_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean events and their visitors per hour, filling gaps with zeros so that outages are visible."""
    return hourly.count_hourly_visitors_gap_filled(
        Dataset(spark, data_dir).table("raw_events")
    )


def event_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and revenue dropped by the quality filter per hour.

    Rows flagged as both duplicate and corrupt count as corrupt. ``unknown_rows`` are dropped because a flag is missing.
    """
    return quality.summarize_quality_by_hour(
        Dataset(spark, data_dir).table("raw_events")
    )


def hourly_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the raw table's closed hours and return the updated hourly table.

    Clean, non-deleted events are aggregated into one row per hour from the first to the last purchase, and all raw
    rows in closed hours are soft-deleted. Hourly rows are appended, so late events add another row for the same hour.
    """
    store = JobContext(spark, data_dir).store(RAW_EVENTS, HOURLY_ARCHIVE)
    compaction.compact(store, RAW_EVENTS, HOURLY_ARCHIVE)
    return store.read(HOURLY_ARCHIVE)


def hourly_recompute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert the hours with new or late events, then return the updated hourly table.

    Use this instead of ``hourly_compaction`` to get one row per hour with exact distinct counts. Other hours are
    unchanged, and gaps are not filled.
    """
    store = JobContext(spark, data_dir).store(RAW_EVENTS, HOURLY_ARCHIVE)
    compaction.recompute_hours(store, RAW_EVENTS, HOURLY_ARCHIVE)
    return store.read(HOURLY_ARCHIVE)


def hourly_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics for all closed hours from the remaining clean raw rows, including those already rolled up.

    Use this to replace a corrupted hourly table. The raw table is not modified.
    """
    ctx = JobContext(spark, data_dir)
    return compaction.rebuild_hourly(ctx.table("raw_events"), ctx.output)


def compaction_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending nightly rollups and return the hourly rows added by each.

    Each run processes the closed-hour rows that were loaded before ``run_ts`` (midnight) and not processed by an
    earlier run. A late event therefore adds another row for its hour in a later run.
    """
    store = JobContext(spark, data_dir).store(RAW_EVENTS)
    nightly.catch_up(store, RAW_EVENTS, HOURLY_ARCHIVE_BY_RUN)
    return store.read(HOURLY_ARCHIVE_BY_RUN)


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rolled-up hour's revenue between the raw table and the rollup ledger.

    A positive ``difference`` suggests a rollup was inserted twice. A negative one suggests rows were soft-deleted
    without being aggregated. Run this before a purge, which removes the raw rows needed for the comparison.
    """
    dataset = Dataset(spark, data_dir)
    return hourly.reconcile_hours(
        dataset.table("raw_events"), dataset.table("hourly_ledger")
    )


def raw_events_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete all rows in closed hours, including those with quality flags set, and return the raw table.

    No rows are physically removed. ``ts_s`` is the event time in epoch seconds.
    """
    store = JobContext(spark, data_dir).store(RAW_EVENTS)
    compaction.soft_delete(store, RAW_EVENTS)
    return store.read(RAW_EVENTS).select(
        unix_seconds("ts").alias("ts_s"),
        "party_id",
        "page_view_id",
        "event_type",
        "item_price",
        "is_deleted",
    )


def raw_events_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the raw table and count the retained and purged rows per UTC day.

    Only soft-deleted rows are removed. Old rows that are not soft-deleted arrived late and are still pending rollup.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store(RAW_EVENTS)
    compaction.purge(store, RAW_EVENTS)
    day = utc_day(unix_seconds("ts")).alias("event_day")
    counts_before = ctx.table("raw_events").groupBy(day).count()
    counts_after = (
        store.read(RAW_EVENTS)
        .groupBy(day)
        .agg(count("*").alias("kept_rows"), F.min("ts").alias("first_kept"))
    )
    return (
        counts_before.join(counts_after, "event_day", "left")
        .fillna(0, "kept_rows")
        .select(
            "event_day",
            "kept_rows",
            (col("count") - col("kept_rows")).alias("purged_rows"),
            unix_seconds("first_kept").alias("first_kept_ts"),
        )
    )


def referer_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the referer time series from all raw events and return a summary per month.

    The series is partitioned by UTC month and its files are sorted by time, which makes time range reads efficient.
    """
    ctx = JobContext(spark, data_dir)
    return referers.summarize_months(
        referers.write_referers(ctx.table("raw_events"), ctx.output)
    )


def referer_time_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per referer over the last 72 closed hours of the referer time series.

    Partition pruning limits the scan to the months that overlap the range.
    """
    ctx = JobContext(spark, data_dir)
    referer_series = referers.write_referers(ctx.table("raw_events"), ctx.output)
    end_ts = hourly.find_cutoff(referer_series) or 0
    return referers.count_referer_hits(
        referer_series, end_ts - REFERER_RANGE_HOURS * HOUR, end_ts
    )
