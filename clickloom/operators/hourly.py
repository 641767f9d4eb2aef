"""Hourly KPI rollups of the raw event table.

An hour is closed once the table contains an event from a later hour, regardless of wall-clock time. The cutoff
is the start of the latest hour, in epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    max_by,
    sequence,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import HOUR, hour_start, timestamp_literal
from clickloom.operators.events import is_clean, is_live, is_purchase, revenue_where
from clickloom.operators.kpis import compute_exact_kpis
from clickloom.schemas import HOURLY_KPIS
from clickloom.sources.workspace import checkpoint_df

_SPINE_STRIDE = 4096 * HOUR


def find_cutoff(raw_events: DataFrame) -> int | None:
    """Return the cutoff over all rows, including flagged and soft-deleted ones, or ``None`` for an empty table."""
    return raw_events.agg(hour_start(F.max("ts"))).first()[0]


def is_before_cutoff(cutoff: int | None) -> Column:
    """Check whether a raw row's timestamp is before the cutoff."""
    return lit(False) if cutoff is None else col("ts") < timestamp_literal(cutoff)


def get_rollup_status(raw_events: DataFrame) -> DataFrame:
    """Return one row with the latest timestamp, the cutoff and live row counts before and after it, in one pass."""
    hourly_stats = raw_events.groupBy(hour_start("ts").alias("hour")).agg(
        F.max("ts").alias("latest"), count_if(is_live()).alias("live_rows")
    )
    open_rows = max_by("live_rows", "hour")
    return hourly_stats.agg(
        unix_seconds(F.max("latest")).alias("latest_ts"),
        F.max("hour").alias("cutoff_ts"),
        coalesce(F.sum("live_rows") - open_rows, lit(0)).alias("pending_rows"),
        coalesce(open_rows, lit(0)).alias("open_rows"),
    )


def roll_up(raw_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute KPIs for every hour from the first to the last purchase per ``by`` group, filling gaps with 0."""
    metrics = checkpoint_df(_compute_hourly_metrics(raw_events, by))
    spine = _build_hour_spine(metrics.filter("has_purchase"), by)
    return _to_hourly_schema(spine.join(metrics, [*by, "ts_start"], "left"), by)


def aggregate_active_hours(raw_events: DataFrame) -> DataFrame:
    """Compute KPIs only for the hours that have events, with or without purchases."""
    return _to_hourly_schema(_compute_hourly_metrics(raw_events, ()), ())


def count_hourly_visitors_gap_filled(raw_events: DataFrame) -> DataFrame:
    """Count clean events and visitors per hour, zero-filling gaps between the first and last hour to expose outages."""
    events_by_hour = raw_events.filter(is_clean()).groupBy(
        hour_start("ts").alias("ts_start")
    )
    counts = checkpoint_df(
        events_by_hour.agg(
            count("*").alias("event_count"),
            count_distinct("party_id").alias("visitors"),
        )
    )
    gap_filled = (
        _build_hour_spine(counts, ()).join(counts, "ts_start", "left").fillna(0)
    )
    return gap_filled.select(
        "ts_start", (col("ts_start") + HOUR).alias("ts_end"), "event_count", "visitors"
    )


def reconcile_hours(raw_events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare the revenue of rolled-up raw rows with ``hourly`` and report the ``difference`` per hour.

    Only revenue is exactly additive across multiple rollups of an hour, so any difference in it indicates an error.
    """
    raw_totals = (
        raw_events.filter(col("is_deleted") == 1)
        .groupBy(hour_start("ts").alias("ts_start"))
        .agg(
            count("*").alias("deleted_rows"),
            revenue_where(is_clean() & is_purchase()).alias("raw_revenue"),
        )
    )
    hourly_totals = hourly.groupBy("ts_start").agg(
        count("*").alias("hourly_rows"), F.sum("revenue").alias("hourly_revenue")
    )
    joined = raw_totals.join(hourly_totals, "ts_start", "left").fillna(0)
    return joined.withColumn("difference", col("hourly_revenue") - col("raw_revenue"))


def mark_deleted(raw_events: DataFrame, condition: Column) -> DataFrame:
    """Soft-delete the rows matching ``condition`` by setting ``is_deleted``."""
    return raw_events.withColumn(
        "is_deleted", when(condition, 1).otherwise(col("is_deleted"))
    )


def _compute_hourly_metrics(raw_events: DataFrame, by: Sequence[str]) -> DataFrame:
    return compute_exact_kpis(
        raw_events.withColumn("ts_start", hour_start("ts")), [*by, "ts_start"]
    )


def _build_hour_spine(hours: DataFrame, by: Sequence[str]) -> DataFrame:
    """Generate every hour from min to max ``ts_start``, in chunks because one outlier timestamp can add decades."""
    chunk_start = col("stride")
    last_hour = col("last")
    bounds = hours.groupBy(*by).agg(
        F.min("ts_start").alias("first"), F.max("ts_start").alias("last")
    )
    chunks = bounds.withColumn(
        "stride", explode(sequence("first", last_hour, lit(_SPINE_STRIDE)))
    )
    chunk_hours = sequence(
        chunk_start, least(chunk_start + (_SPINE_STRIDE - HOUR), last_hour), lit(HOUR)
    )
    return chunks.select(*by, explode(chunk_hours).alias("ts_start"))


def _to_hourly_schema(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    filled = metrics.withColumn("ts_end", col("ts_start") + HOUR).fillna(0)
    return filled.select(
        *by, *[col(field.name).cast(field.dataType) for field in HOURLY_KPIS]
    )
