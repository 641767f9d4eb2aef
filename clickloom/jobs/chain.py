"""End-to-end pipeline from the click topic to the served totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from clickloom.jobs.compaction import compact, get_rollup_row_count
from clickloom.jobs.serving import register_store_stats_view
from clickloom.operators.hourly import is_before_cutoff
from clickloom.sources.store import Store, Table
from clickloom.sources.topics import Topic
from clickloom.streaming.ingest import ingest_clicks
from clickloom.streaming.runs import StreamConfig
from clickloom.tables import HOURLY_ARCHIVE, RAW_EVENTS, live_rows


def refresh_totals(
    topic: Topic,
    store: Store,
    progress: str,
    raw: Table = RAW_EVENTS,
    hourly: Table = HOURLY_ARCHIVE,
) -> DataFrame:
    """Ingest the topic's available messages, roll up closed hours and query the statistics view.

    Each stage tracks its progress, so rerunning after an interruption returns the same row: the cutoff, the
    number of hourly rows added so far, the number of raw rows in the open hour, and the totals.
    """
    ingest_clicks(
        topic, store, StreamConfig(store.spark, progress), raw
    ).awaitTermination()
    cutoff = compact(store, raw, hourly)
    snapshot = store.snapshot()
    open_hour_events = snapshot.read(raw.narrowed_to(live_rows)).filter(
        ~is_before_cutoff(cutoff)
    )
    return register_store_stats_view(store, raw, hourly).select(
        lit(cutoff).cast("long").alias("cutoff_ts"),
        lit(get_rollup_row_count(snapshot, hourly)).cast("long").alias("new_hours"),
        open_hour_events.agg(count("*")).scalar().alias("open_rows"),
        "*",
    )
