"""Input dataset and scratch space for reports that run jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from clickloom.sources.dataset import Dataset
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table
from clickloom.sources.stored_topics import ParquetSink
from clickloom.sources.text_files import write_lines
from clickloom.sources.workspace import new_workspace
from clickloom.streaming.runs import StreamConfig


class JobContext(Dataset):
    """An input dataset with a new ``scratch`` directory on the cluster's shared storage for all job output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.scratch = new_workspace(spark, "report")

    @cached_property
    def output(self) -> OutputDirectory:
        """The directory for output that the job overwrites in full."""
        return OutputDirectory(self.spark, f"{self.scratch}/output")

    @cached_property
    def sink(self) -> ParquetSink:
        """The sink for messages that the job publishes."""
        return ParquetSink(f"{self.scratch}/messages")

    @cached_property
    def run(self) -> StreamConfig:
        """The config for a stream that starts at the earliest offset and stops once it has caught up."""
        return StreamConfig(self.spark, f"{self.scratch}/progress")

    def store(self, *seed_tables: Table) -> Store:
        """Create a store with the given tables seeded from the dataset, using copy-on-write."""
        store = Store(self.spark, f"{self.scratch}/store")
        with store.transaction() as transaction:
            for table in seed_tables:
                transaction.adopt(table, self.path(table.name))
        return store

    def text_files(self, name: str) -> str:
        """Write a table of lines to a directory of text files, the input format of the load jobs."""
        return write_lines(self.table(name), f"{self.scratch}/{name}")
