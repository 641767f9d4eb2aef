"""Shop KPI reports over stored events and the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas, tables
from clickloom.jobs.snapshots import backfill_windows
from clickloom.operators import distincts, funnel, kpis
from clickloom.operators.events import clean_events
from clickloom.plans.work_area import JobContext
from clickloom.sources.dataset import Dataset
from clickloom.sources.stored_topics import TopicReplayer
from clickloom.streaming import figures

WATERMARK_BATCHES = 3


def kpi_windows_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue, buyers, visitors, purchases, conversion rate and order value per ten-minute window.

    Returns one row per epoch-aligned window with clean events, whether or not they have been rolled up. These KPIs
    are the source of truth for validating the streaming jobs' estimates.
    """
    return kpis.compute_exact_window_kpis(_read_clean_events(spark, data_dir))


def kpi_windows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute KPIs with approximate distinct counts, as the streaming jobs do.

    Revenue is exact and the counts have about 5% error. In exchange, only one sketch per window and task is shuffled.
    """
    return kpis.compute_approx_window_kpis(_read_clean_events(spark, data_dir))


def kpi_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs per item over all stored events, to show which items convert visitors into buyers.

    Events without an item, such as page views, are excluded. An item that was never bought has revenue 0.
    """
    return kpis.compute_kpis_by_item(_read_clean_events(spark, data_dir))


def kpi_by_referer_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs per UTC day and referring domain, to show where converting traffic comes from.

    Each event is attributed to its own referer, so the shop's domain appears too. Events without a referring domain
    form one null group per day.
    """
    return kpis.compute_kpis_by_referer_domain(_read_clean_events(spark, data_dir))


def session_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders behind the purchase count: each purchasing session with its items, value and time range.

    ``hour_count`` is the number of hours with a purchase, which is how many times hourly KPIs count the session.
    """
    return kpis.aggregate_session_orders(_read_clean_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session funnel from item view to basket to purchase, to show where sessions drop off.

    A session is attributed to the UTC day it started. ``buying`` counts sessions with a purchase via any path.
    """
    return funnel.compute_daily_funnel(_read_clean_events(spark, data_dir))


def distinct_overcount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing hourly and ten-minute distinct counts overstates daily visitors and purchases.

    A visitor active in several periods is counted in each. Returns one row per UTC day with the true counts and both
    sums.
    """
    return distincts.compute_daily_overcount(_read_clean_events(spark, data_dir))


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, monthly and overall distinct counts using only stored hourly sketches.

    Unlike counts, sketches can be merged without double counting, so the raw rows need not be retained for this.
    ``period`` is a day such as 2025-03-01, a month such as 2025-03, or ``all``. Revenue is exact.
    """
    ctx = JobContext(spark, data_dir)
    summaries = distincts.build_hourly_summaries(clean_events(ctx.table("raw_events")))
    return distincts.compute_period_totals(ctx.output.replace_table(summaries))


def kpi_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ten-minute KPI messages with exact counts from a snapshot of the click topic.

    Used to repair consumer state after an outage. The messages are written as JSON lines and read back; null metrics
    are omitted from the JSON.
    """
    ctx = JobContext(spark, data_dir)
    return backfill_windows(ctx.topic("shop_topic"), ctx.output)


def kpi_stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per window from the stream that publishes windows as they change.

    All clean clicks with a timestamp are counted, even if late or redelivered. Revenue is exact; visitors and
    purchases are approximate.
    """
    ctx = JobContext(spark, data_dir)
    figures.publish_changed_windows(
        ctx.topic("shop_topic"), ctx.sink, ctx.run
    ).awaitTermination()
    return ctx.sink.last_published(spark, schemas.CHANGED_WINDOW, "start_ts")


def kpi_stream_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest output of the stream that publishes all windows, with conversion rate, in every batch.

    Intended for stateless consumers. Uses the same events and metrics as ``kpi_stream_update``.
    """
    ctx = JobContext(spark, data_dir)
    figures.publish_window_series(
        ctx.topic("shop_topic"), ctx.sink, ctx.run
    ).awaitTermination()
    return ctx.sink.last_published(spark, schemas.SERIES_WINDOW, "start_ts")


def kpi_stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised windows, each published once, from a stream with a one-hour watermark.

    Windows that end within an hour of the latest event are still open and are not emitted. ``event_count`` is the
    number of events in a window when it closed. The topic is replayed in consecutive arrival-time ranges, and the
    stream is restarted between them, so that late events actually arrive after their windows have closed.
    """
    ctx = JobContext(spark, data_dir)
    replayer = TopicReplayer(
        ctx.table("shop_topic"), f"{ctx.scratch}/replay", spans=WATERMARK_BATCHES
    )
    for span in replayer.spans:
        replayer.deliver(span)
        figures.publish_final_windows(
            replayer.topic, ctx.sink, ctx.run
        ).awaitTermination()
    return ctx.sink.published(spark, schemas.FINAL_WINDOW).drop("delivery")


def kpi_stream_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exact ten-minute KPIs from a stream and return the table once the stream has caught up.

    The result matches a batch run over the same clicks, regardless of arrival order or micro-batch boundaries.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    figures.maintain_exact_windows(
        ctx.topic("shop_topic"), store, ctx.run
    ).awaitTermination()
    return store.read(tables.WINDOW_METRICS)


def _read_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(Dataset(spark, data_dir).table("raw_events"))
