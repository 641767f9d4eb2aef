"""E-commerce KPIs: revenue, buyers, visitors, purchases, conversion rate (cr) and average order value (aov).

Visitors are distinct parties; buyers and purchases are the distinct parties and sessions among purchase events.
Input events are expected in the format returned by ``events.clean_events`` and ``events.clean_clicks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from clickloom.functions.epoch import HOUR, floor_to, utc_day
from clickloom.functions.urls import url_domain
from clickloom.operators.events import is_purchase
from clickloom.schemas import WINDOW_KPIS

WINDOW_SECONDS = 600

# Maps each distinct-count metric to the role code that tags the parties or sessions it counts.
ROLES = {"buyers": 0, "visitors": 1, "purchases": 2}

_KPI_COLUMNS = ("revenue", *ROLES, "cr", "aov")


def event_revenue() -> Column:
    """Return an event's revenue: the price (possibly null) for a purchase, otherwise 0."""
    return when(is_purchase(), col("item_price")).otherwise(0)


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add ``cr`` and ``aov``, each null when its denominator is 0."""
    return totals.withColumns(
        {
            "cr": try_divide("buyers", "visitors"),
            "aov": try_divide("revenue", "purchases"),
        }
    )


def explode_roles(events: DataFrame, extra_roles: Sequence[int] = ()) -> DataFrame:
    """Explode each event into one row per applicable ``role``, with the party or session ID to count as ``member``.

    Every event also gets a row for each of ``extra_roles``, with a null member.
    """
    role = col("role")
    purchase_roles = lit([*ROLES.values(), *extra_roles])
    non_purchase_roles = lit([ROLES["visitors"], *extra_roles])
    member = when(role == ROLES["purchases"], col("session_id")).when(
        role.isin(*ROLES.values()), col("party_id")
    )
    roles = when(is_purchase(), purchase_roles).otherwise(non_purchase_roles)
    return events.withColumn("role", explode(roles)).withColumn("member", member)


def member_count_aggs(condition: Column) -> list[Column]:
    """Return per-role counts of non-null members matching ``condition``. Expects distinct (role, member) rows."""
    is_counted = condition & col("member").isNotNull()
    return [
        count_if(is_counted & (col("role") == code)).alias(name)
        for name, code in ROLES.items()
    ]


def compute_exact_kpis(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact KPIs and ``has_purchase`` per key. Revenue is null only if all events are unpriced purchases.

    Three ``count_distinct`` calls would expand every event into four rows; this replicates only purchases, which are
    rare. The main shuffle is by key and member after partial aggregation, so hot keys and bots do not cause skew.
    """
    revenue = when(col("role") == ROLES["visitors"], event_revenue())
    members = (
        explode_roles(events)
        .groupBy(*keys, "role", "member")
        .agg(F.sum(revenue).alias("revenue"))
    )
    totals = members.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"),
        *member_count_aggs(lit(True)),
        bool_or(col("role") == ROLES["purchases"]).alias("has_purchase"),
    )
    return with_ratios(totals)


def compute_approx_kpis(events: DataFrame, key: Column | str) -> DataFrame:
    """Compute KPIs and ``event_count`` per key, with about 5% error on distinct counts. Supports streaming."""
    totals = events.groupBy(key).agg(
        count("*").alias("event_count"),
        F.sum(event_revenue()).alias("revenue"),
        approx_count_distinct(when(is_purchase(), col("party_id"))).alias("buyers"),
        approx_count_distinct("party_id").alias("visitors"),
        approx_count_distinct(when(is_purchase(), col("session_id"))).alias(
            "purchases"
        ),
    )
    return with_ratios(totals)


def with_window_start(events: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``start_ts``, the start of the event's epoch-aligned tumbling window."""
    if window_seconds <= 0:
        raise ValueError(f"the window width must be positive, got {window_seconds}")
    return events.withColumn("start_ts", floor_to(col("seconds"), window_seconds))


def to_window_kpi_schema(kpis: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``end_ts`` and select the columns in output schema order."""
    return kpis.withColumn("end_ts", col("start_ts") + window_seconds).select(
        *WINDOW_KPIS.names
    )


def compute_exact_window_kpis(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute exact KPIs for each non-empty window."""
    return to_window_kpi_schema(
        compute_exact_kpis(with_window_start(events, window_seconds), ["start_ts"]),
        window_seconds,
    )


def compute_approx_window_kpis(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute window KPIs with approximate distinct counts, using one small shuffle and fixed-size state per window."""
    return to_window_kpi_schema(
        compute_approx_kpis(with_window_start(events, window_seconds), "start_ts"),
        window_seconds,
    )


def compute_kpis_by_item(events: DataFrame) -> DataFrame:
    """Compute exact KPIs per item."""
    return _compute_kpi_breakdown(
        events.filter(col("item_id").isNotNull()), ["item_id"]
    )


def compute_kpis_by_referer_domain(events: DataFrame) -> DataFrame:
    """Compute exact KPIs per UTC day and referring domain. Events without a domain are grouped under null."""
    keys = {
        "event_day": utc_day(col("seconds")),
        "referer_domain": url_domain(col("referer")),
    }
    return _compute_kpi_breakdown(events.withColumns(keys), list(keys))


def aggregate_session_orders(events: DataFrame) -> DataFrame:
    """Aggregate purchases per session into item counts, order value, time span and number of distinct hours."""
    purchases = events.filter(is_purchase() & col("session_id").isNotNull())
    return purchases.groupBy("session_id").agg(
        count("*").alias("item_count"),
        count_if(col("item_price").isNull()).alias("unpriced_count"),
        coalesce(F.sum("item_price"), lit(0)).alias("order_value"),
        F.min("seconds").alias("first_ts"),
        F.max("seconds").alias("last_ts"),
        count_distinct(floor_to(col("seconds"), HOUR)).alias("hour_count"),
    )


def aggregate_purchases_by_item(notifications: DataFrame) -> DataFrame:
    """Return each item's purchase notification count, null quantity count and total units."""
    return (
        notifications.filter(col("item_url").isNotNull())
        .groupBy("item_url")
        .agg(
            count("*").alias("messages"),
            count_if(col("purchase").isNull()).alias("unusable"),
            coalesce(F.sum("purchase"), lit(0)).alias("units"),
        )
    )


def _compute_kpi_breakdown(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_ratios(compute_exact_kpis(events, keys).fillna(0, "revenue")).select(
        *keys, *_KPI_COLUMNS
    )
