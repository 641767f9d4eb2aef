"""Decode JSON topic messages into typed rows and look up topic offsets. Decoding never fails on malformed input."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds, when

from clickloom.functions.epoch import DAY, floor_to
from clickloom.functions.json_text import with_parsed_json
from clickloom.functions.text import lenient_utf8
from clickloom.schemas import (
    CLICK_FIELDS,
    HISTORY,
    MESSAGE_POSITION,
    PURCHASE_NOTIFICATION,
    build_struct,
)


def decode_text_payloads(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and payload as a string, without trimming or parsing it."""
    return messages.select(
        *MESSAGE_POSITION.names, lenient_utf8(col("payload")).alias("message")
    )


def decode_clicks(
    messages: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Add all sixteen click columns (or only ``columns``) and a ``readable`` flag for payloads that are JSON objects.

    A missing or mistyped field, such as a quoted price, is null. Selecting fewer columns speeds up parsing.
    """
    fields = [field for field in CLICK_FIELDS if columns is None or field[1] in columns]
    schema = build_struct(**{key: data_type for key, _, data_type in fields})
    click = col("click")
    return with_parsed_json(
        messages, "click", col("payload").cast("string"), schema
    ).select(
        *messages.columns,
        click.isNotNull().alias("readable"),
        *[click[key].alias(name) for key, name, _ in fields],
    )


def decode_purchases(messages: DataFrame) -> DataFrame:
    """Decode purchase notifications into partition, offset, ``purchase`` (units) and ``item_url``."""
    notifications = with_parsed_json(
        messages, "notice", col("payload").cast("string"), PURCHASE_NOTIFICATION
    )
    return notifications.select(
        *MESSAGE_POSITION.names, "notice.purchase", "notice.item_url"
    )


def decode_histories(messages: DataFrame) -> DataFrame:
    """Decode browsing histories into partition, offset, arrival time, ``uid`` and ``visits``."""
    histories = with_parsed_json(
        messages, "history", col("payload").cast("string"), HISTORY
    )
    return histories.select(
        *MESSAGE_POSITION.names, "arrived_at", "history.uid", "history.visits"
    )


def get_last_complete_day_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``start_offset`` and exclusive ``end_offset`` for the last complete UTC day.

    As in a broker's offset lookup by timestamp, each bound is the first offset that arrived at or after midnight,
    or the partition's end offset if there is none.
    """
    arrival_ts = unix_seconds("arrived_at")
    offset = col("msg_offset")
    midnight = col("midnight")

    def offset_for_timestamp(timestamp: Column) -> Column:
        return coalesce(F.min(when(arrival_ts >= timestamp, offset)), F.max(offset) + 1)

    return (
        messages.withColumn(
            "midnight", messages.agg(floor_to(F.max(arrival_ts), DAY)).scalar()
        )
        .groupBy("msg_partition")
        .agg(
            offset_for_timestamp(midnight - DAY).alias("start_offset"),
            offset_for_timestamp(midnight).alias("end_offset"),
        )
    )
