"""Serving-layer totals that combine the hourly table with raw rows that have not been rolled up yet.

Purchases are the sum of the distinct session counts of each hourly row and of the live rows. A session with purchases
in two hours is therefore double-counted once both are rolled up; ``operators.distincts`` measures and avoids this.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    count_distinct,
    lit,
    map_filter,
    map_from_arrays,
    split,
    struct,
    to_json,
    try_divide,
    when,
)

from clickloom.functions.epoch import utc_day
from clickloom.functions.json_text import to_json_object
from clickloom.operators.events import (
    PURCHASE_EVENT,
    clean_events,
    is_live,
    is_purchase,
)
from clickloom.operators.joins import Lookup

STATS_VIEW = "stats_view"

# A SQL template with placeholders for the two tables, so it can be used to define a live view.
MERGED_TOTALS_SQL = f"""
    SELECT revenue, purchases, try_divide(revenue, purchases) AS aov
    FROM (
        SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(purchases), 0) AS purchases
        FROM (
            SELECT CAST(sum(item_price) AS DOUBLE) AS revenue, count(DISTINCT session_id) AS purchases
            FROM {{raw_events}}
            WHERE is_deleted = 0 AND detected_duplicate = 0 AND detected_corruption = 0
                AND event_type = '{PURCHASE_EVENT}'
            UNION ALL
            SELECT sum(revenue), sum(purchases) FROM {{hourly}}
        )
    )"""

_TABLE_NAME_PATTERN = r"\A[A-Za-z0-9_.]*\z"
_FIELD_LIST_PATTERN = r"\A[A-Za-z0-9_.,]*\z"

_INVALID_NAME_MESSAGE = "names may hold only ASCII letters, digits, underscores and dots; commas separate fields"


def live_purchases(raw_events: DataFrame) -> DataFrame:
    """Return the clean purchases that have not yet been rolled up into the hourly table."""
    return clean_events(raw_events).filter(is_live() & is_purchase())


def compute_daily_totals(raw_events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute revenue, purchases and average order value per UTC day across the raw and hourly tables."""
    live_totals = (
        live_purchases(raw_events)
        .groupBy(utc_day(col("seconds")).alias("event_day"))
        .agg(
            F.sum("item_price").cast("double").alias("revenue"),
            count_distinct("session_id").alias("purchases"),
        )
    )
    hourly_totals = hourly.select(
        utc_day(col("ts_start")).alias("event_day"), "revenue", "purchases"
    )
    return (
        live_totals.unionByName(hourly_totals)
        .groupBy("event_day")
        .agg(
            coalesce(F.sum("revenue"), lit(0.0)).alias("revenue"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumn("aov", try_divide("revenue", "purchases"))
    )


def process_requests(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Process requests for fields of ``tables``, returning one response row per row of the requested table.

    Each row has the request's ``outcome`` (ok, invalid or unknown) and the requested fields, both as columns and as a
    JSON ``answer``. A rejected request yields a single error row. Request text is only compared with known names and
    is never interpolated into a query.
    """
    field_list = col("field_list")
    table_name = col("table_name")
    outcome = col("outcome")
    is_well_formed = field_list.rlike(_FIELD_LIST_PATTERN) & table_name.rlike(
        _TABLE_NAME_PATTERN
    )
    fields_by_table = map_from_arrays(
        lit(list(tables)), array(*[lit(table.columns) for table in tables.values()])
    )
    fields_exist = array_size(array_except("wanted", fields_by_table[table_name])) == 0
    validated = requests.withColumn("wanted", split(field_list, ",")).withColumn(
        "outcome",
        when(is_well_formed & fields_exist, "ok")
        .when(is_well_formed, "unknown")
        .otherwise("invalid"),
    )

    valid_requests = Lookup(
        validated.filter(outcome == "ok").select(
            "table_name", "request_id", outcome, "wanted"
        ),
        "table_name",
    )
    available_tables = "; ".join(
        f"{name} ({', '.join(table.columns)})" for name, table in tables.items()
    )
    error_message = when(outcome == "invalid", _INVALID_NAME_MESSAGE).otherwise(
        f"the only tables and fields are {available_tables}"
    )
    error_json = to_json_object(error_message.alias("error")).alias("answer")
    error_responses = validated.filter(outcome != "ok").select(
        "request_id", outcome, error_json
    )
    responses = [
        *(
            _select_requested_fields(valid_requests, name, table)
            for name, table in tables.items()
        ),
        error_responses,
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), responses
    )


def _select_requested_fields(
    valid_requests: Lookup, table_name: str, table: DataFrame
) -> DataFrame:
    joined = valid_requests.join_to(
        table.select(lit(table_name).alias("table_name"), struct("*").alias("row")),
        spread_by=["row"],
    )
    values = {field: col("row")[field] for field in table.columns}
    field_map = map_from_arrays(
        lit(table.columns), array(*[value.cast("variant") for value in values.values()])
    )
    response_json = to_json(
        map_filter(field_map, lambda field, _: array_contains("wanted", field))
    )
    columns = [
        when(array_contains("wanted", field), value).alias(field)
        for field, value in values.items()
    ]
    return joined.select(
        "request_id", "outcome", *columns, response_json.alias("answer")
    )
