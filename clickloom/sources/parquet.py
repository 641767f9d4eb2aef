"""Read Parquet with an explicit schema, and write it with settings that enable data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.session import configured

# Session config: the number of partitions to shuffle rows into before parsing. If unset, rows are not repartitioned.
PARSE_TASKS_CONF = "spark.clickloom.parseTasks"

# Reader option: include files in all subdirectories. This disables partition discovery.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}

_WRITE_CONF = {
    # Parquet keeps no statistics for Spark's default timestamp type (INT96), so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that writes to one or two output partitions uses concurrent writers instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    spread: bool = False,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or directory.

    Row groups are not splittable, so a table with a few large ones is read by only a few tasks. Set ``spread`` for rows
    that are expensive to parse: they are repartitioned first if ``PARSE_TASKS_CONF`` is set on the session.
    """
    df = spark.read.schema(schema).options(**options).parquet(path)
    return repartition_for_parsing(df) if spread else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    spread: bool = False,
    **options: str,
) -> DataFrame:
    """Read Parquet as a stream, picking up new files recursively as they arrive. See ``read_parquet``."""
    df = (
        spark.readStream.schema(schema)
        .options(**(RECURSIVE_LOOKUP_OPTIONS | options))
        .parquet(path)
    )
    return repartition_for_parsing(df) if spread else df


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame to a new directory, partitioned by the ``partition_by`` columns."""
    with configured(df.sparkSession, _WRITE_CONF):
        df.write.parquet(path, partitionBy=list(partition_by))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a file scan into ``PARSE_TASKS_CONF`` partitions, if that config is set.

    Partitioning on each row's index within its file keeps the result deterministic across task retries.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return (
        df.repartition(int(num_partitions), "_metadata.row_index")
        if num_partitions
        else df
    )
