"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir`` so that it outlives executors."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import DirectoryAllocator, generate_unique_name


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
        return get_shared_dir(spark)
    return checkpoint_dir.rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/clickloom/{spark.sparkContext.applicationId}"


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path for one job run."""
    return f"{get_application_dir(spark)}/{purpose}-{generate_unique_name()}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse by queries that need all of its columns."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream reads benefit from column pruning."""
    return _write_and_reload(rows, new_workspace(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with ScratchSpace() as scratch:
        yield scratch.table(rows, purpose)


class ScratchSpace(ExitStack):
    """Context manager that tracks a multi-step job's temporary tables and directories and deletes them on exit."""

    def folder(self, spark: SparkSession, purpose: str) -> str:
        """Allocate a temporary directory path without creating the directory."""
        allocator = DirectoryAllocator(spark)
        path = allocator.new(get_application_dir(spark), f"{purpose}-")
        self.callback(allocator.discard, path)
        return path

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame as a temporary Parquet table so that downstream reads benefit from column pruning."""
        return _write_and_reload(rows, self.folder(rows.sparkSession, purpose))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
