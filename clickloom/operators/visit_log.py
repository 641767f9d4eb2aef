"""Parse and aggregate tab-separated visit logs. Each line has an integer user ID, fractional epoch seconds and a URL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    get,
    lit,
    pmod,
    size,
    split,
    when,
)

from clickloom.functions.epoch import DAY, floor_div
from clickloom.functions.evaluation import with_pushdown_barrier
from clickloom.functions.text import trim_whitespace
from clickloom.functions.urls import url_domain
from clickloom.schemas import VISIT_CELL

NUM_SHARDS = 256
VALID = "valid"

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


@dataclass(frozen=True)
class UserSample:
    """A sample of users whose ID modulo ``modulus`` equals ``remainder``. A modulus of 1 selects all users."""

    modulus: int = NUM_SHARDS
    remainder: int = 178

    def __post_init__(self) -> None:
        if not 0 <= self.remainder < self.modulus:
            raise ValueError(
                f"no user id leaves the remainder {self.remainder} modulo {self.modulus}"
            )


def shard_id(uid: Column, num_shards: int) -> Column:
    """Return the user ID modulo ``num_shards`` as a non-negative shard ID."""
    return pmod(uid, lit(num_shards)).cast("int")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``uid``, ``ts_ms``, ``url`` and ``outcome``, which is ``valid`` or the first validation error."""
    fields = col("_fields")
    uid, seconds, url = (get(fields, index) for index in range(3))
    millis = when(seconds.rlike(_DECIMAL_PATTERN), seconds.try_cast("double")) * 1000
    parsed = (
        lines.withColumn(
            "_fields", with_pushdown_barrier(split(trim_whitespace(col("line")), "\t"))
        )
        .withColumn(
            "uid",
            with_pushdown_barrier(
                when(uid.rlike(_INTEGER_PATTERN), uid.try_cast("long"))
            ),
        )
        .withColumn("_millis", with_pushdown_barrier(millis))
        .withColumns(
            {
                "ts_ms": when(
                    col("_millis") < 2.0**63, col("_millis").try_cast("long")
                ),
                "url": url,
            }
        )
    )
    outcome = (
        when(size(fields) != 3, "field_count")
        .when(uid == "-", "anonymous")
        .when(~url.startswith("http"), "not_http")
        .when(col("uid").isNull(), "bad_uid")
        .when(col("ts_ms").isNull(), "bad_time")
        .otherwise(VALID)
    )
    return parsed.withColumn("outcome", outcome).drop("_fields", "_millis")


def parse_visits(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``uid``, ``ts_ms`` and ``url``, truncating timestamps to whole milliseconds."""
    return (
        classify_lines(lines).filter(col("outcome") == VALID).select(*VISIT_CELL.names)
    )


def parse_sampled_cells(lines: DataFrame, sample: UserSample) -> DataFrame:
    """Parse the sampled users' visits and deduplicate by user and timestamp, keeping the URL that sorts last."""
    visits = parse_visits(lines).filter(
        shard_id(col("uid"), sample.modulus) == sample.remainder
    )
    return visits.groupBy("uid", "ts_ms").agg(F.max("url").alias("url"))


def compute_shard_sizes(visits: DataFrame, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Return the visit count, user count and maximum visits per user for each shard, including empty shards."""
    sizes = (
        visits.groupBy("uid")
        .count()
        .groupBy(shard_id(col("uid"), num_shards).alias("shard"))
        .agg(
            F.sum("count").alias("visit_count"),
            count("*").alias("users"),
            F.max("count").alias("max_user_visits"),
        )
    )
    all_shards = visits.sparkSession.range(0, num_shards, 1, 1).select(
        col("id").cast("int").alias("shard")
    )
    return all_shards.join(sizes, "shard", "left").fillna(0)


def compute_daily_domain_traffic(visits: DataFrame) -> DataFrame:
    """Count visits and distinct users per UTC day and domain.

    The main shuffle key includes the user ID, which avoids skew from popular domains.
    """
    day_ts = floor_div(col("ts_ms"), DAY * 1000) * DAY
    per_day = with_domain(visits).groupBy(day_ts.alias("day_ts"), "domain")
    return per_day.agg(
        count("*").alias("visit_count"), count_distinct("uid").alias("users")
    )


def estimate_domain_reach(visits: DataFrame) -> DataFrame:
    """Count visits and estimate distinct users per domain, shuffling only one small sketch per domain and task."""
    per_domain = with_domain(visits).groupBy("domain")
    return per_domain.agg(
        count("*").alias("visit_count"), approx_count_distinct("uid").alias("users")
    )


def with_domain(visits: DataFrame) -> DataFrame:
    """Add a ``domain`` column extracted from ``url`` and drop visits without a domain."""
    return visits.withColumn(
        "domain", with_pushdown_barrier(url_domain(col("url")))
    ).filter(col("domain").isNotNull())
