"""Shared streaming query setup: checkpoint location, trigger, state store and micro-batch handling."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.functions.json_text import to_json_object
from clickloom.session import configured
from clickloom.sources.files import FileSystemClient
from clickloom.sources.store import (
    ConcurrentModificationError,
    Store,
    Table,
    Transaction,
)
from clickloom.sources.topics import Sink, StartingOffsets, Topic

logger = logging.getLogger(__name__)

BatchHandler = Callable[[Transaction, DataFrame, int], None]

# Small state is a row per window or day; large state grows with the data.
StateSize = Literal["none", "small", "large"]

SMALL_STATE_PARTITIONS = 8

# Keep large state in RocksDB on executor disks and checkpoint only the changelog after each micro-batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Runtime configuration for a streaming query.

    ``progress`` is the query's dedicated checkpoint directory for offsets and state. With a trigger ``interval`` such
    as ``"10 seconds"``, the query runs until stopped. Without one, it processes the available data and terminates.

    Each of the ``state_partitions`` is checkpointed after every micro-batch, and their number is fixed on first start.
    The default is a few for small state and one per core for large, not a cluster's thousands of shuffle partitions.
    """

    spark: SparkSession
    progress: str
    interval: str | None = None
    starting: StartingOffsets = "earliest"
    state_partitions: int | None = None
    merge_every: int = 30

    def read(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream from the checkpointed offsets, or from ``starting`` on the first run."""
        return topic.stream(self.spark, self.progress, self.starting)

    def stream_id(self) -> str:
        """Return the query ID that Spark assigned on first start. It is stable for the lifetime of the checkpoint."""
        return json.loads(
            FileSystemClient(self.spark).read_text(f"{self.progress}/metadata")
        )["id"]

    def start(
        self,
        job: str,
        writer: DataStreamWriter,
        mode: str = "append",
        state: StateSize = "none",
    ) -> StreamingQuery:
        """Start the query. Raise ``ValueError`` if the checkpoint belongs to a job with a different description."""
        checkpoint_owner = FileSystemClient(self.spark).first_text(
            f"{self.progress}/job", job
        )
        if checkpoint_owner != job:
            raise ValueError(
                f"{self.progress} holds the progress of '{checkpoint_owner}', not of '{job}'"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with configured(self.spark, self._state_settings(state)):
            return (
                writer.outputMode(mode)
                .option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )

    def publish(
        self, job: str, df: DataFrame, sink: Sink, mode: str, state: StateSize = "small"
    ) -> StreamingQuery:
        """Publish one JSON message for each row that an aggregation emits in the given output mode."""
        return self.send(
            job,
            df.select(to_json_object(*df.columns).alias("value")),
            sink,
            mode,
            state,
        )

    def send(
        self,
        job: str,
        messages: DataFrame,
        sink: Sink,
        mode: str = "append",
        state: StateSize = "none",
    ) -> StreamingQuery:
        """Publish already serialized messages with a ``value`` and an optional ``key``."""
        return self.start(job, sink.writer(messages, self.stream_id), mode, state)

    def append(self, job: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append each row to a Parquet table, exactly once."""
        return self.start(job, df.writeStream.format("parquet").option("path", path))

    def commit(
        self,
        job: str,
        df: DataFrame,
        store: Store,
        batch_handler: BatchHandler,
        tables_to_compact: Sequence[Table],
        mode: str = "append",
        state: StateSize = "none",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its ID, committing its changes to the store exactly once.

        Spark replays a micro-batch if the query stopped before recording it as complete. The batch ID is committed
        atomically with the changes, so replays are detected. Small directories in ``tables_to_compact`` are compacted
        every ``merge_every`` micro-batches to keep commits and reads from slowing down over time.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress_key = f"stream.{self.stream_id()}"
            with store.transaction() as transaction:
                if batch_id > transaction.marks.get(progress_key, -1):
                    batch_handler(transaction, batch_df, batch_id)
                    transaction.marks[progress_key] = batch_id
                else:
                    logger.info("Delivery %d of %s was committed before", batch_id, job)
                    # Force evaluation, because the query's state store only advances when the batch is computed.
                    batch_df.write.format("noop").mode("append").save()
            if (batch_id + 1) % self.merge_every == 0:
                for table in tables_to_compact:
                    # A conflict means another job just rewrote these directories, so there is nothing left to compact.
                    with suppress(ConcurrentModificationError):
                        store.consolidate(table)

        return self.start(job, df.writeStream.foreachBatch(commit_batch), mode, state)

    def _state_settings(self, state: StateSize) -> dict[str, str]:
        if state == "none":
            return {}
        if state == "small":
            return {
                "spark.sql.shuffle.partitions": str(
                    self.state_partitions or SMALL_STATE_PARTITIONS
                )
            }
        default_partitions = max(
            SMALL_STATE_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        return {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or default_partitions
            ),
            **_ROCKSDB_STATE_CONF,
        }


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a running query and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()


def await_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call can return on a source poll that was already in progress, so wait twice.
    query.processAllAvailable()
    query.processAllAvailable()
