"""Browsing histories (one row per user with an array of visits) and conversion to and from individual visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    format_string,
    lit,
    octet_length,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from clickloom.functions.epoch import HOUR, floor_div, millis_to_seconds
from clickloom.operators.visit_log import with_domain

# A Spark row cannot exceed 2 GiB. Each visit in an array takes at most _BYTES_PER_VISIT bytes plus its URL.
MAX_HISTORY_BYTES = 2**31 - 2**20
_BYTES_PER_VISIT = 40

_HISTORY_KEY_COLUMNS = ("uid", "gender_age")


def merge_labels(panel: DataFrame) -> DataFrame:
    """Combine ``gender`` and ``age`` into the training schema's label, which is null if either is null."""
    return panel.select(
        "uid", concat("gender", lit(":"), "age").alias("gender_age"), "visits"
    )


def filter_labelled(histories: DataFrame) -> DataFrame:
    """Return the histories with a non-null label."""
    return histories.filter(col("gender_age").isNotNull())


def explode_visits(histories: DataFrame) -> DataFrame:
    """Return one row per visit, including null visits, with its position in the history."""
    timestamp_ms = col("visit.timestamp")
    return histories.select(
        *_HISTORY_KEY_COLUMNS, posexplode("visits").alias("visit_no", "visit")
    ).select(
        *_HISTORY_KEY_COLUMNS,
        "visit_no",
        timestamp_ms.alias("timestamp_ms"),
        millis_to_seconds(timestamp_ms).alias("timestamp_s"),
        "visit.url",
    )


def build_histories(visits: DataFrame, max_bytes: int = MAX_HISTORY_BYTES) -> DataFrame:
    """Build one history per user and label, sorted by timestamp and URL.

    Visits are sorted in hourly buckets that are then concatenated, so sorting a bot's visits is spread across many
    tasks. A history exceeding ``max_bytes`` fails the job before it is assembled, with an error naming the user.
    """
    hourly_visits = visits.groupBy(
        *_HISTORY_KEY_COLUMNS, floor_div(col("timestamp"), HOUR * 1000).alias("hour")
    ).agg(
        sort_array(collect_list(struct("timestamp", "url"))).alias("visits"),
        F.sum(coalesce(octet_length("url"), lit(0)) + _BYTES_PER_VISIT).alias("bytes"),
    )
    is_oversized = (
        F.sum("bytes").over(Window.partitionBy(*_HISTORY_KEY_COLUMNS)) > max_bytes
    )
    error_message = format_string(
        f"the history of user %s does not fit into a row of {max_bytes} bytes", "uid"
    )
    validated = hourly_visits.withColumn(
        "visits",
        when(is_oversized, raise_error(error_message)).otherwise(col("visits")),
    )
    sorted_hours = sort_array(collect_list(struct("hour", "visits")))
    return validated.groupBy(*_HISTORY_KEY_COLUMNS).agg(
        flatten(sorted_hours["visits"]).alias("visits")
    )


def summarize_histories(histories: DataFrame) -> DataFrame:
    """Return the visit count and the first and last visit of each sorted history."""
    first_visit = element_at("visits", 1)
    last_visit = element_at("visits", -1)
    return histories.select(
        *_HISTORY_KEY_COLUMNS,
        size("visits").cast("long").alias("visit_count"),
        first_visit["timestamp"].alias("first_ms"),
        first_visit["url"].alias("first_url"),
        last_visit["timestamp"].alias("last_ms"),
        last_visit["url"].alias("last_url"),
    )


def compute_domain_audience(histories: DataFrame) -> DataFrame:
    """Compute visits, distinct users and share of the domain's visits for each domain and class."""
    visits = with_domain(
        filter_labelled(histories).select(
            *_HISTORY_KEY_COLUMNS, explode("visits.url").alias("url")
        )
    )
    audience = visits.groupBy("domain", "gender_age").agg(
        count("*").alias("visit_count"), count_distinct("uid").alias("users")
    )
    domain_total = F.sum("visit_count").over(Window.partitionBy("domain"))
    return audience.withColumn("visit_share", col("visit_count") / domain_total)
