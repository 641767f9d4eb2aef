"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    year,
)

HOUR = 3600
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to(seconds: Column, width: int) -> Column:
    """Round down to the start of the epoch-aligned bucket of ``width`` seconds."""
    return seconds - pmod(seconds, lit(width))


def millis_to_seconds(millis: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1000)


def hour_start(timestamp: Column | str) -> Column:
    """Return the start of a timestamp's UTC hour in epoch seconds."""
    return floor_to(unix_seconds(timestamp), HOUR)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def year_month(seconds: Column) -> Column:
    """Convert epoch seconds to the UTC month as a YYYYMM integer, such as 202503."""
    day = utc_day(seconds)
    return year(day) * 100 + month(day)


def timestamp_literal(seconds: int) -> Column:
    """Build a timestamp literal that allows predicate pushdown to the Parquet scan."""
    return timestamp_seconds(lit(seconds))
