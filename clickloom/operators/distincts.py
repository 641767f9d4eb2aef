"""Distinct counts across periods. They are non-additive, so they cannot be summed from shorter periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from clickloom.functions.epoch import DAY, HOUR, floor_div, floor_to, utc_day
from clickloom.operators.events import is_purchase, revenue_where
from clickloom.operators.kpis import ROLES, WINDOW_SECONDS, explode_roles

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

_SKETCH_COLUMNS = ("visitors", "buyers", "purchases")
_WORD_BITS = 64


def compute_daily_overcount(events: DataFrame) -> DataFrame:
    """Return exact daily visitors and purchases alongside the sums of their hourly and ten-minute counts.

    These sums count a member once for every period in which it is active. The active periods are encoded in a few
    bitmasks per member and day, so a single shuffle covers all three granularities.
    """
    masks = {"hourly": _activity_masks(HOUR), "window": _activity_masks(WINDOW_SECONDS)}
    members = (
        explode_roles(events)
        .filter(col("member").isNull() | (col("role") != ROLES["buyers"]))
        .groupBy(utc_day(col("seconds")).alias("event_day"), "role", "member")
        .agg(
            *[
                sum(bit_count(mask) for mask in words).alias(period)
                for period, words in masks.items()
            ]
        )
    )
    count_aggs = []
    for metric in ("visitors", "purchases"):
        is_counted = col("member").isNotNull() & (col("role") == ROLES[metric])
        count_aggs.append(count_if(is_counted).alias(metric))
        count_aggs += [
            F.sum(when(is_counted, col(period)).otherwise(0)).alias(
                f"{period}_{metric}"
            )
            for period in masks
        ]
    return members.groupBy("event_day").agg(*count_aggs)


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def build_hourly_summaries(events: DataFrame) -> DataFrame:
    """Build one bounded-size row per hour with revenue and HLL sketches of visitors, buyers and purchases."""
    return events.groupBy(floor_to(col("seconds"), HOUR).alias("ts_start")).agg(
        revenue_where(is_purchase()).alias("revenue"),
        distinct_sketch(col("party_id")).alias("visitors"),
        distinct_sketch(when(is_purchase(), col("party_id"))).alias("buyers"),
        distinct_sketch(when(is_purchase(), col("session_id"))).alias("purchases"),
    )


def compute_period_totals(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries into revenue and approximate distinct counts per day, per month and for ``all``."""
    merge_aggs = [
        F.sum("revenue").alias("revenue"),
        *[hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS],
    ]
    daily = summaries.groupBy(
        utc_day(col("ts_start")).cast("string").alias("period")
    ).agg(*merge_aggs)
    monthly = daily.groupBy(
        regexp_replace("period", r"-\d\d$", "").alias("period")
    ).agg(*merge_aggs)
    overall = monthly.agg(lit("all").alias("period"), *merge_aggs)
    estimates = [hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS]
    return (
        daily.union(monthly)
        .union(overall)
        .select("period", "revenue", *estimates)
        .fillna(0)
    )


def _activity_masks(period_seconds: int) -> list[Column]:
    """Return aggregates that build 64-bit masks with one bit per ``period_seconds`` interval of the day."""
    period_index = floor_div(pmod("seconds", lit(DAY)), period_seconds)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (period_index % _WORD_BITS).cast("int")
    )
    return [
        bit_or(
            when(
                period_index.between(word_start, word_start + _WORD_BITS - 1), bit
            ).otherwise(0)
        )
        for word_start in range(0, DAY // period_seconds, _WORD_BITS)
    ]
