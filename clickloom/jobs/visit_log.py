"""Shard a visit log by user, and quarantine and count its invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from clickloom.operators.visit_log import (
    NUM_SHARDS,
    VALID,
    classify_lines,
    parse_visits,
    shard_id,
    compute_shard_sizes,
)
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.workspace import checkpoint_df, temporary_table


def write_shards(
    lines: DataFrame, output: OutputDirectory, shards: int = NUM_SHARDS
) -> DataFrame:
    """Write ``uid``, ``url`` and ``ts_ms`` as TSV partitioned by user shard, and return the shard sizes.

    The log is parsed once. Spark splits a shard skewed by a very active user across several tasks and files.
    """
    with temporary_table(parse_visits(lines), "visits") as visits:
        tsv_df = visits.select(
            shard_id(col("uid"), shards).alias("shard"),
            concat_ws("\t", "uid", "url", "ts_ms"),
        )
        output.replace(
            tsv_df.hint("rebalance", "shard").write.partitionBy("shard").text
        )
        return checkpoint_df(compute_shard_sizes(visits, shards))


def quarantine_rejects(lines: DataFrame, quarantine: OutputDirectory) -> DataFrame:
    """Quarantine invalid lines with their source file and reason, and return line counts per file and outcome.

    The valid count is each file's total line count minus its rejects, so the log is parsed only once.
    """
    outcome = col("outcome")
    invalid_lines = (
        classify_lines(lines)
        .filter(outcome != VALID)
        .select("log_file", outcome, "line")
    )
    reject_counts = (
        quarantine.replace_table(invalid_lines).groupBy("log_file", outcome).count()
    )
    total_counts = lines.groupBy("log_file", lit(VALID).alias("outcome")).count()
    valid_adjustments = reject_counts.withColumns(
        {"outcome": lit(VALID), "count": -col("count")}
    )
    all_counts = reject_counts.unionByName(total_counts).unionByName(valid_adjustments)
    return (
        all_counts.groupBy("log_file", outcome)
        .agg(F.sum("count").alias("line_count"))
        .filter(col("line_count") > 0)
    )
