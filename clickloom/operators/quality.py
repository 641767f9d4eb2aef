"""Data quality reports on click data excluded from the KPIs: flagged rows, mistyped fields and late events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from clickloom.functions.epoch import hour_start
from clickloom.functions.json_text import CORRUPT_RECORD_COLUMN, with_parsed_json
from clickloom.operators.events import is_clean, is_purchase, revenue_where
from clickloom.schemas import CLICK_FIELDS, STRING, build_struct

ALLOWED_DELAYS = (0, 10, 600, 3600, 21600, 86400)


def summarize_quality_by_hour(raw_events: DataFrame) -> DataFrame:
    """Count rows by quality status and sum the revenue dropped by the quality filter, per hour."""
    status = (
        when(col("detected_corruption") == 1, "corrupt")
        .when(col("detected_duplicate") == 1, "duplicate")
        .when(is_clean(), "clean")
        .otherwise("unknown")
    )
    return raw_events.groupBy(hour_start("ts").alias("ts_start")).agg(
        *[
            count_if(status == name).alias(f"{name}_rows")
            for name in ("clean", "duplicate", "corrupt", "unknown")
        ],
        revenue_where(is_purchase() & (status != "clean")).alias("dropped_revenue"),
    )


def audit_click_fields(messages: DataFrame) -> DataFrame:
    """For each click field, count the messages where it is populated, missing, mistyped or in an unparseable payload.

    Decoding returns null for both missing and mistyped values. To distinguish them, only the messages with a type
    error are reparsed with an all-string schema.
    """
    payload = col("payload").cast("string")
    click = col("click")
    string_fields = col("as_text")
    keys = [key for key, _, _ in CLICK_FIELDS]
    parsed = with_parsed_json(
        messages,
        "click",
        payload,
        build_struct(**{key: data_type for key, _, data_type in CLICK_FIELDS}),
    )
    corrupt_payload = when(click[CORRUPT_RECORD_COLUMN].isNotNull(), payload)
    totals = with_parsed_json(
        parsed, "as_text", corrupt_payload, build_struct(**dict.fromkeys(keys, STRING))
    ).agg(
        count(click).alias("readable"),
        count_if(click.isNull()).alias("unreadable"),
        array(
            *[
                struct(
                    lit(key).alias("field_name"),
                    count(click[key]).alias("filled"),
                    count_if(
                        click[key].isNull() & string_fields[key].isNotNull()
                    ).alias("mistyped"),
                )
                for key in keys
            ]
        ).alias("fields"),
    )
    missing_count = col("readable") - col("filled") - col("mistyped")
    field_stats = totals.select("readable", "unreadable", inline("fields"))
    return field_stats.select(
        "field_name", "filled", missing_count.alias("absent"), "mistyped", "unreadable"
    )


def profile_lateness(
    clicks: DataFrame, allowed_delays: Sequence[int] = ALLOWED_DELAYS
) -> DataFrame:
    """Report the count, revenue and share of clean clicks that arrive later than each allowed delay, in seconds."""
    delay_stats = []
    for delay_seconds in allowed_delays:
        is_late = col("ts_ms") < unix_millis("arrived_at") - delay_seconds * 1000
        delay_stats.append(
            struct(
                lit(delay_seconds).alias("allowed_seconds"),
                count_if(is_late).alias("late_events"),
                revenue_where(is_late & is_purchase()).alias("late_revenue"),
                try_divide(count_if(is_late), count("*")).alias("late_share"),
            )
        )
    return clicks.agg(array(*delay_stats).alias("limits")).select(inline("limits"))
