"""Reports on the visit log and the versioned visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, octet_length, size

from clickloom.jobs.visit_log import quarantine_rejects, write_shards
from clickloom.jobs.visit_store import export_visits, load_visits, upsert_visits
from clickloom.operators import versions, visit_log
from clickloom.plans.work_area import JobContext
from clickloom.schemas import VISIT_CELL
from clickloom.sources.dataset import Dataset
from clickloom.sources.text_files import read_lines, stream_lines
from clickloom.sources.workspace import checkpoint_df
from clickloom.streaming.ingest import ingest_visit_log
from clickloom.tables import VISIT_STORE

# 2025-02-20 00:00 UTC
AS_OF_MS = 1_740_009_600_000
AS_OF_VERSIONS = 5


def visit_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid visit log lines for all users into ``uid``, ``ts_ms`` and ``url``.

    A valid line has three tab-separated fields: a 64-bit integer, a decimal number of seconds, and a URL that starts
    with ``http``. Invalid lines are reported by ``visit_log_rejects``.
    """
    return visit_log.parse_visits(
        Dataset(spark, data_dir).table("visit_log", spread=True)
    )


def visit_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's lines by outcome: ``valid``, or the first failed validation check.

    Invalid lines are quarantined unchanged, so that a faulty collector can be identified and its lines
    repaired.
    """
    ctx = JobContext(spark, data_dir)
    return quarantine_rejects(ctx.table("visit_log", spread=True), ctx.output)


def visit_log_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into 256 shards by user, write each to its own directory and return the shard sizes.

    All of a user's visits go to the same shard. ``max_user_visits`` reveals skew caused by bots.
    """
    ctx = JobContext(spark, data_dir)
    return write_shards(ctx.table("visit_log", spread=True), ctx.output)


def domain_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and exact distinct users per domain and UTC day, over all valid visit log lines."""
    return visit_log.compute_daily_domain_traffic(visit_log_parse(spark, data_dir))


def domain_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and approximate distinct users (about 5% error) per domain."""
    return visit_log.estimate_domain_reach(visit_log_parse(spark, data_dir))


def visit_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a 1/256 sample of users from the log's text files into a new versioned table.

    A cell is a user's URL at one millisecond; conflicts resolve to the maximum URL. The latest 4096 cells per user
    are retained.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    load_visits(read_lines(spark, ctx.text_files("visit_log")), store)
    return store.read(VISIT_STORE).select(*VISIT_CELL.names)


def visit_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sampled users' log lines into a working copy of the versioned table and return it.

    A log cell overwrites a stored cell with the same user and timestamp. Each user then keeps the latest 4096 cells.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store(VISIT_STORE)
    upsert_visits(ctx.table("visit_log", spread=True), store)
    return store.read(VISIT_STORE).select(*VISIT_CELL.names)


def visit_store_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of log files into a working copy of the versioned table and summarise each user's cells.

    The table matches that of ``visit_store_upsert``. ``logged_versions`` counts the cells that came from the log.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store(VISIT_STORE)
    lines = stream_lines(spark, ctx.text_files("visit_log"))
    ingest_visit_log(lines, store, ctx.run).awaitTermination()
    return (
        store.read(VISIT_STORE)
        .groupBy("uid")
        .agg(
            count("*").alias("versions"),
            count("writer").alias("logged_versions"),
            F.min("ts_ms").alias("oldest_ms"),
            F.max("ts_ms").alias("newest_ms"),
            max_by("url", "ts_ms").alias("newest_url"),
        )
    )


def visit_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the export per user, as seen by an external reader, before and after upserting the log.

    The versioned table is exported twice to the same plain Parquet directory; ``export_no`` 2 overwrites 1.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store(VISIT_STORE)

    def run_export(export_no: int) -> DataFrame:
        export_visits(store, ctx.output)
        by_user = spark.read.parquet(ctx.output.root).groupBy(
            lit(export_no).alias("export_no"), "uid"
        )
        return by_user.agg(
            count("*").alias("cells"),
            F.min("ts_ms").alias("oldest_ms"),
            F.max("ts_ms").alias("newest_ms"),
            max_by("url", "ts_ms").alias("newest_url"),
            F.sum(octet_length("url")).alias("url_bytes"),
        )

    first_summary = checkpoint_df(run_export(1))
    upsert_visits(ctx.table("visit_log", spread=True), store)
    return first_summary.union(run_export(2))


def visit_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest URL, its timestamp and the number of visible versions."""
    return versions.get_latest_cells(Dataset(spark, data_dir).table("visit_store"))


def visit_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five latest URLs as of 2025-02-20 00:00 UTC.

    Cells that are now beyond the version limit are excluded, even if they are still stored.
    """
    return versions.get_cells_as_of(
        Dataset(spark, data_dir).table("visit_store"), AS_OF_MS, AS_OF_VERSIONS
    )


def visit_store_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's browsing history, oldest visit first, and write it as a JSON message for scoring."""
    ctx = JobContext(spark, data_dir)
    histories = versions.collect_user_histories(ctx.table("visit_store"))
    return ctx.output.replace_json_lines(histories).select(
        "uid", size("visits").alias("visit_count"), "visits"
    )
