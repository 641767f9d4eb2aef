"""Reports that decode, audit, load and replay the click and purchase topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from clickloom.jobs import event_load, snapshots
from clickloom.operators import quality
from clickloom.operators.events import clean_clicks
from clickloom.operators.messages import decode_clicks, decode_text_payloads
from clickloom.plans.work_area import JobContext
from clickloom.schemas import (
    CLICK,
    ITEM_TOTALS,
    MESSAGE_POSITION,
    PURCHASE_NOTIFICATION,
    build_struct,
)
from clickloom.sources.dataset import Dataset
from clickloom.streaming import figures, ingest
from clickloom.tables import RAW_EVENTS


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each click message into its partition, offset and sixteen typed columns.

    Types are not coerced: a mistyped value, such as a quoted price, nulls only that field. A payload that is not a
    JSON object yields sixteen nulls.
    """
    return decode_clicks(_read_click_messages(spark, data_dir)).select(
        *MESSAGE_POSITION.names, *CLICK.names
    )


def click_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decoding outcomes for each click field.

    Each message counts as ``filled``, ``absent``, ``mistyped`` or ``unreadable``. Mistyped values indicate a faulty
    producer and would otherwise be dropped silently.
    """
    return quality.audit_click_fields(_read_click_messages(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click event lateness, to help choose how long windows and hours stay open.

    Returns one row per allowed lateness, from zero to one day, with the clean events and revenue it would drop.
    """
    return quality.profile_lateness(clean_clicks(_read_click_messages(spark, data_dir)))


def event_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event table from the whole click topic and summarise each hourly load.

    A message is assigned to the first HH:30 load after its arrival. JSON objects are loaded regardless of their flags;
    all other payloads are quarantined. Returns one row per non-empty load, counted from the written tables.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    last_load_ts = (
        ctx.table("shop_topic")
        .agg(event_load.next_load_time(F.max("arrived_at")))
        .first()[0]
    )
    event_load.load_events(ctx.topic("shop_topic"), store, last_load_ts or 0)
    return event_load.build_load_report(store.snapshot())


def click_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks into an empty raw table and return the stored rows.

    Every message with a timestamp in the years 1970 to 9999 is stored once, flagged or not, since readers apply the
    quality filter. ``ts_s`` is the stored timestamp in epoch seconds.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    ingest.ingest_clicks(ctx.topic("shop_topic"), store, ctx.run).awaitTermination()
    return store.read(RAW_EVENTS).select(
        *MESSAGE_POSITION.names,
        unix_seconds("ts").alias("ts_s"),
        "party_id",
        "session_id",
        "event_type",
        "item_price",
        "detected_duplicate",
        "detected_corruption",
        "is_deleted",
    )


def topic_offset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click messages between the start and end offsets of the last complete UTC day.

    Used to redeliver that day to a consumer. As with a broker, messages are selected by offset, not by their own
    arrival time. The offsets of every partition are recorded.
    """
    ctx = JobContext(spark, data_dir)
    messages = snapshots.replay_last_day(ctx.topic("shop_topic"), ctx.output)
    return messages.select(*MESSAGE_POSITION.names, col("payload").cast("string"))


def purchase_topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase topic messages as text and print a preview.

    Used to inspect a topic before writing a decoder. Nothing is parsed or truncated; invalid UTF-8 becomes U+FFFD.
    """
    topic = Dataset(spark, data_dir).topic("purchase_topic")
    snapshots.preview_topic(spark, topic)
    return decode_text_payloads(topic.read(spark))


def purchase_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream of purchase notifications into one typed row per message.

    ``purchase`` is the number of units, or null if the notification does not provide a 32-bit integer.
    """
    ctx = JobContext(spark, data_dir)
    table_path = f"{ctx.scratch}/purchases"
    ingest.ingest_purchases(
        ctx.topic("purchase_topic"), table_path, ctx.run
    ).awaitTermination()
    return spark.read.schema(
        build_struct(MESSAGE_POSITION, PURCHASE_NOTIFICATION)
    ).parquet(table_path)


def purchase_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published running totals of purchased units per item.

    Zero and negative units are included in the sum; notifications without a valid number count as ``unusable``.
    """
    ctx = JobContext(spark, data_dir)
    figures.publish_purchase_totals(
        ctx.topic("purchase_topic"), ctx.sink, ctx.run
    ).awaitTermination()
    return ctx.sink.last_published(spark, ITEM_TOTALS, "item_url")


def _read_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("shop_topic", spread=True)
