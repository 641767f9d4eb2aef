"""Referer time series: event times and referers, partitioned by UTC month and sorted by time within each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from clickloom.functions.epoch import hour_start, timestamp_literal, year_month
from clickloom.schemas import TIMESTAMP, INT, STRING, build_struct
from clickloom.sources.outputs import OutputDirectory

_REFERER_SCHEMA = build_struct(ts=TIMESTAMP, referer=STRING, year_month=INT)


def write_referers(raw_events: DataFrame, output: OutputDirectory) -> DataFrame:
    """Overwrite the time series with all rows of the raw table and return it.

    Rebalancing by hour keeps the time ranges of Parquet row groups narrow. Spark coalesces small partitions
    and splits skewed ones, without the sampling pass that range partitioning requires.
    """
    referers = (
        raw_events.select("ts", "referer", hour_start("ts").alias("hour"))
        .hint("rebalance", "hour")
        .select("ts", "referer", year_month(col("hour")).alias("year_month"))
        .sortWithinPartitions("year_month", "ts")
    )
    return output.replace_table(referers, "year_month")


def read_referers(output: OutputDirectory) -> DataFrame:
    """Read the time series most recently written to ``output``."""
    return output.spark.read.schema(_REFERER_SCHEMA).parquet(output.current().path)


def summarize_months(referers: DataFrame) -> DataFrame:
    """Return the row count, non-null referer count, and first and last timestamps for each month."""
    return referers.groupBy("year_month").agg(
        count("*").alias("row_count"),
        count("referer").alias("referer_count"),
        *_time_range_aggs(),
    )


def count_referer_hits(referers: DataFrame, start: int, end: int) -> DataFrame:
    """Count hits per referer in ``[start, end)``, given in epoch seconds. Other months' partitions are pruned."""
    partition_filter = col("year_month").between(
        year_month(lit(start)), year_month(lit(end - 1))
    )
    time_filter = (col("ts") >= timestamp_literal(start)) & (
        col("ts") < timestamp_literal(end)
    )
    hits = referers.filter(partition_filter & time_filter & col("referer").isNotNull())
    return hits.groupBy("referer").agg(count("*").alias("hits"), *_time_range_aggs())


def _time_range_aggs() -> tuple[Column, Column]:
    return unix_seconds(F.min("ts")).alias("first_ts"), unix_seconds(F.max("ts")).alias(
        "last_ts"
    )
