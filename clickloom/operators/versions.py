"""The versioned visit table: one cell per ``uid`` and ``ts_ms``, with only each user's latest versions visible.

Excess versions may remain in storage, so every reader applies the version limit. To avoid skew, no operator here
shuffles all of a user's cells to one task, since a bot can account for a large part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
)

from clickloom.operators.joins import Lookup
from clickloom.session import configured

MAX_VERSIONS = 4096

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


class VersionLimit:
    """Holds the retention cutoff timestamp for each user with more than ``max_versions`` cells.

    Cutoffs are computed from the two key columns alone, which may contain duplicate keys. Users within the limit are
    only counted, and URLs are never shuffled.
    """

    def __init__(self, cells: DataFrame, max_versions: int = MAX_VERSIONS) -> None:
        self._newest_surplus = None
        if max_versions < 1:
            raise ValueError(f"at least one version must be kept, got {max_versions}")
        keys = cells.select("uid", "ts_ms")
        users_over_limit = Lookup(
            keys.groupBy("uid").count().filter(col("count") > max_versions), "uid"
        )
        if users_over_limit.size:
            candidates = users_over_limit.join_to(keys, spread_by=["ts_ms"])
            # Spark applies the window group limit before the shuffle only for ranks up to this threshold.
            with configured(
                cells.sparkSession, {_WINDOW_GROUP_LIMIT_CONF: str(max_versions + 1)}
            ):
                self._newest_surplus = Lookup(
                    _get_nth_latest_timestamp(candidates, max_versions + 1), "uid"
                )

    def visible(self, cells: DataFrame) -> DataFrame:
        """Return the cells within the version limit."""
        return self.flagged(cells).filter(~col("is_surplus")).select(*cells.columns)

    def flagged(self, cells: DataFrame) -> DataFrame:
        """Add an ``is_surplus`` flag that marks the cells beyond the version limit."""
        if self._newest_surplus is None:
            return cells.withColumn("is_surplus", lit(False))
        with_cutoff = self._newest_surplus.join_to(
            cells, spread_by=["ts_ms"], how="left"
        )
        return with_cutoff.withColumn(
            "is_surplus", coalesce(col("ts_ms") <= col("nth_ms"), lit(False))
        )


def get_visible_cells(cells: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Return each user's latest ``max_versions`` cells."""
    return VersionLimit(cells, max_versions).visible(cells)


def get_latest_cells(cells: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Return each user's latest cell and number of visible ``versions``."""
    return cells.groupBy("uid").agg(
        F.max("ts_ms").alias("ts_ms"),
        max_by("url", "ts_ms").alias("url"),
        least(count("*"), lit(max_versions)).alias("versions"),
    )


def get_cells_as_of(
    cells: DataFrame, as_of_ms: int, versions: int, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Return each user's latest ``versions`` visible cells before ``as_of_ms``, ranked from 1.

    A cell is visible if its rank plus the number of the user's cells at or after ``as_of_ms`` is within the limit.
    Only the few requested cells therefore need ranking, and Spark prunes each task's rows to those before the shuffle.
    """
    rank = col("version_rank")
    earlier_cells = (
        cells.filter(col("ts_ms") < as_of_ms)
        .withColumn("version_rank", row_number().over(_latest_first_window("uid")))
        .filter(rank <= versions)
    )
    newer_counts = (
        cells.filter(col("ts_ms") >= as_of_ms)
        .groupBy("uid")
        .agg(count("*").alias("newer"))
    )
    visible_cells = earlier_cells.join(newer_counts, "uid", "left").filter(
        rank + coalesce("newer", lit(0)) <= max_versions
    )
    return visible_cells.select("uid", "version_rank", "ts_ms", "url")


def collect_user_histories(
    cells: DataFrame, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Build one browsing history per user, with ``uid`` as a string and visits in chronological order.

    The version limit is applied before visits are collected, so no array exceeds ``max_versions`` elements.
    """
    visit = struct(col("ts_ms").alias("timestamp"), "url")
    cells_by_user = get_visible_cells(cells, max_versions).groupBy(
        col("uid").cast("string").alias("uid")
    )
    return cells_by_user.agg(sort_array(collect_list(visit)).alias("visits"))


def _get_nth_latest_timestamp(keys: DataFrame, n: int) -> DataFrame:
    """Return each user's n-th latest distinct timestamp as ``nth_ms``. Expects the user's key count in ``count``.

    Each task emits only its latest ``n`` keys per user. These are ranked in two stages, first per split and then
    per user, with the number of splits chosen to make both rankings about the same size.
    """
    rank = col("rank")
    candidates = (
        keys.withColumn("split", spark_partition_id() % ceil(sqrt(col("count") / n)))
        .withColumn("rank", dense_rank().over(_latest_first_window("uid", "split")))
        .filter(rank <= n)
    )
    ranked = candidates.withColumn(
        "rank", dense_rank().over(_latest_first_window("uid"))
    )
    return ranked.filter(rank == n).groupBy("uid").agg(F.max("ts_ms").alias("nth_ms"))


def _latest_first_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(col("ts_ms").desc())
