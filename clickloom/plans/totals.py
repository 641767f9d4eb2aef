"""Reports on the serving-layer totals, which merge the live raw rows with the hourly table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import serving
from clickloom.jobs.chain import refresh_totals
from clickloom.jobs.compaction import get_rollup_row_count, stage_compaction
from clickloom.operators import stats
from clickloom.operators.events import (
    clean_clicks,
    has_valid_timestamp,
    is_purchase,
    revenue_where,
)
from clickloom.plans.work_area import JobContext
from clickloom.schemas import DOUBLE, INT, LONG, RUNNING_TOTALS, STRING, build_struct
from clickloom.sources.dataset import Dataset
from clickloom.sources.literals import create_literal_df
from clickloom.sources.stored_topics import TopicReplayer
from clickloom.streaming.figures import publish_totals
from clickloom.streaming.ingest import ingest_clicks
from clickloom.streaming.runs import await_available_data, running
from clickloom.tables import HOURLY_ARCHIVE, RAW_EVENTS

_VIEW_SAMPLE_SCHEMA = build_struct(
    step=INT,
    phase=STRING,
    rolled_up_rows=LONG,
    expected_revenue=DOUBLE,
    revenue=DOUBLE,
    purchases=LONG,
    aov=DOUBLE,
)


def merged_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue, purchases and average order value in one row, and register it as ``stats_view``.

    The hourly table covers rolled-up events and the live raw rows cover the rest, so the totals are current without
    scanning the full history.
    """
    dataset = Dataset(spark, data_dir)
    return serving.register_parquet_stats_view(
        spark, dataset.path("raw_events"), dataset.path("hourly_archive")
    )


def merged_stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, purchases and average order value per UTC day from the hourly table and live raw rows.

    Average order value is derived from the daily sums; hourly ratios are never averaged.
    """
    dataset = Dataset(spark, data_dir)
    return stats.compute_daily_totals(
        dataset.table("raw_events"), dataset.table("hourly_archive")
    )


def stats_field_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and response values of each field request against the stats view.

    A request is ``invalid`` if a name contains unsafe characters, ``unknown`` if it references another table or
    field, and ``ok`` otherwise. The responses are also written as JSON objects.
    """
    ctx = JobContext(spark, data_dir)
    merged_stats_view(spark, data_dir)
    return serving.write_responses(ctx.table("stats_requests"), ctx.output).drop(
        "answer"
    )


def merged_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw events and return the last published all-time totals.

    The hourly table is aggregated once, at startup. Revenue is exact; ``live_purchases`` is approximate.
    """
    ctx = JobContext(spark, data_dir)
    publish_totals(
        ctx.stream("raw_events"), ctx.table("hourly_archive"), ctx.sink, ctx.run
    ).awaitTermination()
    return ctx.sink.last_published(spark, RUNNING_TOTALS)


def topic_to_merged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click topic into an empty raw table, run the rollup and return the totals.

    Also reports the cutoff, the number of hourly rows added and the number of raw rows in the open hour.
    """
    ctx = JobContext(spark, data_dir)
    return refresh_totals(
        ctx.topic("shop_topic"), ctx.store(HOURLY_ARCHIVE), ctx.run.progress
    )


def compaction_under_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the stats view while rollups and the ingest stream write to the same tables concurrently.

    The click topic arrives in two batches, each with worst-case timing: after a rollup starts and before it commits.
    The view is sampled before and after each commit. ``expected_revenue`` is computed from the sources alone, as the
    initial total plus the purchases delivered so far; ``revenue`` must always equal it.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store(RAW_EVENTS, HOURLY_ARCHIVE)
    replayer = TopicReplayer(
        ctx.table("shop_topic", spread=True), f"{ctx.scratch}/replay", spans=2
    )
    initial_totals = serving.register_store_stats_view(store).first()
    expected_revenue = initial_totals.revenue
    samples = [(0, "opening", 0, expected_revenue, *initial_totals)]

    def sample_view(phase: str) -> None:
        totals = spark.table(stats.STATS_VIEW).first()
        samples.append(
            (
                len(samples),
                phase,
                get_rollup_row_count(store.snapshot()),
                expected_revenue,
                *totals,
            )
        )

    with running(
        ingest_clicks(
            replayer.topic, store, replace(ctx.run, interval="100 milliseconds")
        )
    ) as ingest_query:
        for span in replayer.spans:
            with store.transaction() as transaction:
                expected_revenue += _sum_ingestible_revenue(replayer.deliver(span))
                stage_compaction(transaction)
                await_available_data(ingest_query)
                sample_view("roll-up in flight")
            sample_view("roll-up committed")
    return create_literal_df(spark, _VIEW_SAMPLE_SCHEMA, samples)


def _sum_ingestible_revenue(messages: DataFrame) -> int:
    return (
        clean_clicks(messages)
        .agg(revenue_where(has_valid_timestamp() & is_purchase()))
        .first()[0]
    )
