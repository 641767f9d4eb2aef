"""Streaming jobs that compute real-time shop KPIs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    max_by,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.epoch import HOUR
from clickloom.operators import kpis
from clickloom.operators.distincts import distinct_sketch
from clickloom.operators.events import to_raw_events, clean_clicks
from clickloom.operators.kpis import ROLES, WINDOW_SECONDS
from clickloom.operators.messages import decode_purchases
from clickloom.operators.stats import live_purchases
from clickloom.schemas import CHANGED_WINDOW, FINAL_WINDOW, RAW_EVENT, SERIES_WINDOW
from clickloom.sources.literals import create_literal_df
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table, Transaction
from clickloom.sources.topics import Sink, Topic, outside_offset_ranges
from clickloom.sources.workspace import checkpoint_df
from clickloom.streaming.ingest import get_ingested_offsets
from clickloom.streaming.runs import StreamConfig
from clickloom.tables import HOURLY_ARCHIVE, RAW_EVENTS, WINDOW_METRICS, live_rows

# An extra role in addition to ``ROLES``, used to track each window's running revenue.
_REVENUE_ROLE = len(ROLES)

# Spark timestamps are limited to about 9.2e12 seconds on either side of the epoch.
_MAX_SECONDS = 9 * 10**12


def publish_changed_windows(
    topic: Topic, sink: Sink, run: StreamConfig, width: int = WINDOW_SECONDS
) -> StreamingQuery:
    """Publish a window's updated KPIs whenever it receives an event, however late. State is never evicted."""
    windows = kpis.compute_approx_window_kpis(clean_clicks(run.read(topic)), width)
    return run.publish(
        f"changed windows of {width} s",
        windows.select(*CHANGED_WINDOW.names),
        sink,
        "update",
    )


def publish_window_series(
    topic: Topic, sink: Sink, run: StreamConfig, width: int = WINDOW_SECONDS
) -> StreamingQuery:
    """Publish the KPIs of all windows, including the conversion rate, after every micro-batch."""
    windows = kpis.compute_approx_window_kpis(clean_clicks(run.read(topic)), width)
    return run.publish(
        f"all windows of {width} s",
        windows.select(*SERIES_WINDOW.names),
        sink,
        "complete",
    )


def publish_final_windows(
    topic: Topic,
    sink: Sink,
    run: StreamConfig,
    width: int = WINDOW_SECONDS,
    lateness: int = HOUR,
) -> StreamingQuery:
    """Publish each window once, when the ``lateness``-second watermark reaches its end, and evict its state.

    Late events for a published window are dropped. The watermark only advances between micro-batches, so order within
    a batch does not matter. Per-trigger rate limits are ignored: splitting a backlog into batches could let a later
    message close the window of an on-time event. Only one sketch per window and task is shuffled regardless.
    """
    seconds = least(greatest("seconds", lit(-_MAX_SECONDS)), lit(_MAX_SECONDS))
    clicks = clean_clicks(run.read(topic.in_arrival_order())).withColumn(
        "time", timestamp_seconds(seconds)
    )
    watermarked = clicks.withWatermark("time", f"{lateness} seconds")
    windows = kpis.compute_approx_kpis(watermarked, window("time", f"{width} seconds"))
    bounds = {
        "start_ts": unix_seconds("window.start"),
        "end_ts": unix_seconds("window.end"),
    }
    final_windows = windows.withColumns(bounds).select(*FINAL_WINDOW.names)
    return run.publish(f"final windows of {width} s", final_windows, sink, "append")


def maintain_exact_windows(
    topic: Topic,
    store: Store,
    run: StreamConfig,
    width: int = WINDOW_SECONDS,
    table: Table = WINDOW_METRICS,
) -> StreamingQuery:
    """Incrementally maintain a table of exact KPIs with one row per window, including late events.

    Structured Streaming does not support distinct counts, and collecting a set per window would put a hot window in a
    single state row. Instead, the state holds one small row per window and member, distributed across executors and
    stored on disk. Each micro-batch adds its new members to the stored counts, so the cost does not grow with history.
    """
    events = kpis.explode_roles(
        kpis.with_window_start(clean_clicks(run.read(topic)), width), [_REVENUE_ROLE]
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    members = (
        events.withColumn("delivered_at", current_timestamp())
        .groupBy("start_ts", "role", "member")
        .agg(
            F.sum(when(col("role") == _REVENUE_ROLE, kpis.event_revenue())).alias(
                "revenue"
            ),
            (F.min("delivered_at") == F.max("delivered_at")).alias("is_new"),
        )
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        updates = batch_df.groupBy("start_ts").agg(
            F.sum("revenue").alias("revenue"), *kpis.member_count_aggs(col("is_new"))
        )
        _upsert_windows(transaction, table, checkpoint_df(updates), width)

    return run.commit(
        f"exact windows of {width} s",
        members,
        store,
        process_batch,
        [table],
        "update",
        state="large",
    )


def publish_totals(
    raw_events: DataFrame, hourly: DataFrame, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    """Publish all-time totals after each micro-batch of raw events, using the hourly table's sums as a baseline.

    The baseline is computed on first start and saved with the checkpoint, since events rolled up later have already
    passed through the stream. The state is one sum and one sketch. Each event must arrive only once, so the
    source cannot be files that get rewritten; for a store's raw table, use ``publish_store_totals``.
    """
    baseline = _get_or_create_baseline(
        run,
        lambda: _compute_baseline_totals(
            hourly, create_literal_df(run.spark, RAW_EVENT), {}
        ),
    )
    return _publish_running_totals(baseline, raw_events, sink, run)


def publish_store_totals(
    topic: Topic,
    store: Store,
    sink: Sink,
    run: StreamConfig,
    raw: Table = RAW_EVENTS,
    hourly: Table = HOURLY_ARCHIVE,
) -> StreamingQuery:
    """Publish a store's all-time totals after each micro-batch from the click topic that feeds its raw table.

    The stream bootstraps from the totals and ingested offsets of a single store snapshot, then reads only the topic.
    The result is therefore independent of ingest and rollup progress, and of any files those jobs rewrite.
    """

    def compute_baseline() -> DataFrame:
        snapshot = store.snapshot()
        live_events = snapshot.read(raw.narrowed_to(live_rows))
        return _compute_baseline_totals(
            snapshot.read(hourly), live_events, get_ingested_offsets(snapshot, raw)
        )

    baseline = _get_or_create_baseline(run, compute_baseline)
    ingested_ranges = {
        partition: (0, end) for partition, end in json.loads(baseline.offsets)
    }
    events = to_raw_events(
        run.read(topic).filter(outside_offset_ranges(ingested_ranges))
    )
    return _publish_running_totals(
        baseline, events.filter(col("ts").isNotNull()), sink, run
    )


def publish_purchase_totals(
    topic: Topic, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    """Publish an item's running totals whenever a purchase event for it arrives."""
    totals = kpis.aggregate_purchases_by_item(decode_purchases(run.read(topic)))
    return run.publish("purchase totals", totals, sink, "update", state="large")


def _aggregate_live_purchases(raw_events: DataFrame) -> DataFrame:
    revenue = coalesce(F.sum("item_price"), lit(0))
    return live_purchases(raw_events).agg(
        revenue.alias("live"), distinct_sketch(col("session_id")).alias("sessions")
    )


def _compute_baseline_totals(
    hourly: DataFrame, raw_events: DataFrame, offsets: Mapping[int, int]
) -> DataFrame:
    """Return one row with total ``revenue``, archived ``purchases``, a sketch of live ``sessions`` and ``offsets``."""
    revenue, purchases = (
        hourly.agg(F.sum("revenue"), F.sum("purchases")).fillna(0).first()
    )
    return _aggregate_live_purchases(raw_events).select(
        (col("live") + lit(revenue)).alias("revenue"),
        lit(purchases).alias("purchases"),
        "sessions",
        lit(json.dumps(list(offsets.items()))).alias("offsets"),
    )


def _get_or_create_baseline(
    run: StreamConfig, compute_baseline: Callable[[], DataFrame]
) -> Row:
    baseline_dir = OutputDirectory(run.spark, f"{run.progress}/opening")
    if not baseline_dir.exists():
        baseline_dir.replace_table(compute_baseline())
    return run.spark.read.parquet(baseline_dir.current().path).first()


def _publish_running_totals(
    baseline: Row, raw_events: DataFrame, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    running_totals = _aggregate_live_purchases(raw_events).select(
        (col("live") + lit(baseline.revenue)).alias("revenue"),
        lit(baseline.purchases).cast("long").alias("archived_purchases"),
        hll_sketch_estimate(hll_union("sessions", lit(baseline.sessions))).alias(
            "live_purchases"
        ),
    )
    totals = running_totals.withColumn(
        "purchases", col("archived_purchases") + col("live_purchases")
    )
    return run.publish(
        "totals",
        totals.withColumn("aov", try_divide("revenue", "purchases")),
        sink,
        "complete",
    )


def _upsert_windows(
    transaction: Transaction, table: Table, updates: DataFrame, width: int
) -> None:
    """Upsert window KPIs. ``updates`` holds each changed window's cumulative revenue and its new member counts."""

    def merge_updates(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            updates.withColumn("changed", lit(True)), allowMissingColumns=True
        )
        totals = combined.groupBy("start_ts").agg(
            max_by("revenue", col("changed").isNotNull()).alias("revenue"),
            *[F.sum(count_col).alias(count_col) for count_col in ROLES],
        )
        return kpis.to_window_kpi_schema(kpis.with_ratios(totals), width)

    transaction.claim(table)
    transaction.rewrite(
        table,
        lambda existing: existing.join(updates, "start_ts", "semi"),
        merge_updates,
    )
