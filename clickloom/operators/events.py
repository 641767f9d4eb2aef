"""Predicates for clean and purchase events, and conversion of click messages to clean or raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import millis_to_seconds
from clickloom.operators.messages import decode_clicks

PURCHASE_EVENT = "itemBuyEvent"

# The years 1970 to 9999 in epoch milliseconds.
_VALID_TIME_RANGE_MS = (0, 253_402_300_799_999)

_FLAG_COLUMNS = ("detected_duplicate", "detected_corruption", "first_in_session")
_METRIC_INPUT_COLUMNS = ("party_id", "session_id", "event_type", "item_price")


def is_clean() -> Column:
    """Check that an event is neither duplicate nor corrupt. Null flags are untrusted and do not pass a filter."""
    return (col("detected_duplicate").cast("int") == 0) & (
        col("detected_corruption").cast("int") == 0
    )


def is_live() -> Column:
    """Check that a row has not been soft-deleted by a rollup."""
    return col("is_deleted") == 0


def is_purchase() -> Column:
    """Check that the event type exactly matches ``PURCHASE_EVENT``. The result is never null."""
    return col("event_type").eqNullSafe(PURCHASE_EVENT)


def has_valid_timestamp() -> Column:
    """Check that a decoded click's timestamp is within the range supported by the raw table."""
    return col("ts_ms").between(*_VALID_TIME_RANGE_MS)


def revenue_where(condition: Column) -> Column:
    """Sum the non-null prices of rows matching ``condition``, defaulting to 0."""
    return coalesce(F.sum(when(condition, col("item_price"))), lit(0))


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw table's clean rows, including soft-deleted ones, with the event time as epoch ``seconds``."""
    return raw_events.filter(is_clean()).withColumn("seconds", unix_seconds("ts"))


def clean_clicks(messages: DataFrame) -> DataFrame:
    """Decode messages and return the clean, timestamped clicks in a format compatible with ``clean_events``."""
    clicks = decode_clicks(
        messages,
        {"ts_ms", "detected_duplicate", "detected_corruption", *_METRIC_INPUT_COLUMNS},
    )
    return clicks.filter(col("ts_ms").isNotNull() & is_clean()).select(
        "arrived_at",
        "ts_ms",
        millis_to_seconds(col("ts_ms")).alias("seconds"),
        *_METRIC_INPUT_COLUMNS,
    )


def to_raw_events(messages: DataFrame) -> DataFrame:
    """Add the raw table's columns to click messages. ``ts`` is null if the timestamp is missing or invalid."""
    return decode_clicks(messages).withColumns(
        {
            "ts": timestamp_seconds(
                when(has_valid_timestamp(), millis_to_seconds(col("ts_ms")))
            ),
            **{flag: col(flag).cast("int") for flag in _FLAG_COLUMNS},
            "is_deleted": lit(0),
            "loaded_at": col("arrived_at"),
        }
    )
