"""Session conversion funnel: item view, add to basket, purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import utc_day
from clickloom.operators.events import PURCHASE_EVENT
from clickloom.operators.joins import Lookup
from clickloom.sources.workspace import checkpoint_df

VIEW_EVENT = "itemViewEvent"
BASKET_EVENT = "itemBasketEvent"


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step in order (ties allowed), by session start day.

    Avoids collecting or sorting a session's events. Its first view and last purchase come from a partial aggregation,
    and it completes the funnel if any of its basket events falls between the two.
    """

    def event_timestamp(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("ts"))

    events = events.filter(col("session_id").isNotNull())
    sessions = checkpoint_df(
        events.groupBy("session_id").agg(
            utc_day(unix_seconds(F.min("ts"))).alias("session_day"),
            F.min(event_timestamp(VIEW_EVENT)).alias("first_view"),
            F.max(event_timestamp(BASKET_EVENT)).alias("last_basket"),
            F.max(event_timestamp(PURCHASE_EVENT)).alias("last_purchase"),
        )
    )
    reached_basket = col("first_view") <= col("last_basket")
    daily_counts = sessions.groupBy("session_day").agg(
        count("*").alias("sessions"),
        count("first_view").alias("viewed"),
        count_if(reached_basket).alias("basketed"),
        count("last_purchase").alias("buying"),
    )

    candidate_sessions = Lookup(
        sessions.filter(reached_basket & (col("first_view") <= col("last_purchase"))),
        "session_id",
    )
    basket_events = candidate_sessions.join_to(
        events.filter(col("event_type") == BASKET_EVENT), spread_by=["ts"]
    )
    qualifying_events = basket_events.filter(
        col("ts").between(col("first_view"), col("last_purchase"))
    )
    completed = qualifying_events.groupBy("session_day").agg(
        count_distinct("session_id").alias("completed")
    )
    counts = daily_counts.join(completed, "session_day", "left").fillna(0, "completed")
    completion_rate = try_divide("completed", "viewed").alias("completion_rate")
    return counts.select(
        "session_day",
        "sessions",
        "viewed",
        "basketed",
        "completed",
        "buying",
        completion_rate,
    )
