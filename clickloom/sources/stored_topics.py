"""Parquet-backed topics, used to archive a broker's topics and to run any job without a broker."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.operators.joins import Lookup
from clickloom.schemas import BINARY, LONG, MESSAGE, build_struct
from clickloom.sources.files import FileSystemClient, DirectoryAllocator
from clickloom.sources.literals import create_literal_df
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.parquet import (
    RECURSIVE_LOOKUP_OPTIONS,
    read_parquet,
    stream_parquet,
    write_parquet,
)
from clickloom.sources.topics import (
    OffsetRanges,
    StartingOffsets,
    outside_offset_ranges,
)

logger = logging.getLogger(__name__)

# Maximum number of offset ranges to push down as a filter for row group skipping. Above this, a join is used.
PUSHED_RANGES = 128

_TRIGGER_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed ``Topic``. ``options`` are passed to Spark's file stream source, e.g. ``maxBytesPerTrigger``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        skipping: OffsetRanges | None = None,
        spread: bool = False,
    ) -> DataFrame:
        """Read the topic as a batch. Parquet statistics prune row groups that contain only skipped offsets."""
        return read_parquet(
            spark, self.path, MESSAGE, spread, **RECURSIVE_LOOKUP_OPTIONS
        ).filter(outside_offset_ranges(skipping))

    def read_range(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        """Read offset ranges using predicate pushdown if there are few, or an equivalent join otherwise."""
        offset_ranges = ranges.take(PUSHED_RANGES + 1)
        if len(offset_ranges) <= PUSHED_RANGES:
            partition = col("msg_partition")
            predicates = [
                (partition == row.msg_partition)
                & _offset_in_range(row.start_offset, row.end_offset)
                for row in offset_ranges
            ]
            return self.read(spark).filter(reduce(or_, predicates, lit(False)))
        joined_df = Lookup(ranges, "msg_partition").join_to(
            self.read(spark), spread_by=["msg_offset"]
        )
        return joined_df.filter(
            _offset_in_range(col("start_offset"), col("end_offset"))
        ).select(*MESSAGE.names)

    def stream(
        self, spark: SparkSession, progress: str, starting: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream.

        A file source cannot start from the latest offset, so the offsets to skip are saved in the checkpoint directory.
        """
        messages = stream_parquet(
            spark, self.path, MESSAGE, spread=True, **self.options
        )
        skipped_offsets = OutputDirectory(spark, f"{progress}/skipped")
        if (
            starting == "latest"
            and not skipped_offsets.exists()
            and not FileSystemClient(spark).exists(f"{progress}/metadata")
        ):
            skipped_offsets.replace_table(
                self.read(spark)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset").alias("skipped"))
            )
        if not skipped_offsets.exists():
            return messages
        offset_lookup = Lookup(
            spark.read.parquet(skipped_offsets.current().path), "msg_partition"
        )
        is_new = col("skipped").isNull() | (col("msg_offset") > col("skipped"))
        return (
            offset_lookup.join_to(messages, spread_by=["msg_offset"], how="left")
            .filter(is_new)
            .select(*MESSAGE.names)
        )

    def in_arrival_order(self) -> ParquetTopic:
        """Return a copy without per-trigger limits, so that each micro-batch reads all pending files.

        With a limit, Spark would split the backlog by file modification time, which may not match arrival order.
        """
        options = {
            key: value
            for key, value in self.options.items()
            if key.lower() not in _TRIGGER_LIMIT_OPTIONS
        }
        if options != self.options:
            logger.warning(
                "Ignoring the limit per trigger, as the files in %s need not be in arrival order",
                self.path,
            )
        return ParquetTopic(self.path, options)


@dataclass(frozen=True)
class ParquetSink:
    """A Parquet-backed ``Sink``. Each micro-batch is published atomically and exactly once, as its own directory.

    Batch IDs are unique only within a stream. A second stream is rejected, as its batches would look like duplicates.
    """

    path: str

    def write(self, messages: DataFrame) -> None:
        """Append a batch of messages to the sink."""
        _cast_to_binary(messages).write.mode("append").parquet(self.path)

    def writer(
        self, messages: DataFrame, get_stream_id: Callable[[], str]
    ) -> DataStreamWriter:
        """Return a stream writer that, unlike Spark's file sink, supports every output mode."""

        def write_batch(batch_df: DataFrame, delivery: int) -> None:
            stream_id = get_stream_id()
            if (
                FileSystemClient(batch_df.sparkSession).first_text(
                    f"{self.path}/_stream", stream_id
                )
                != stream_id
            ):
                raise ValueError(
                    f"{self.path} holds the messages of a stream with another progress folder"
                )
            self.deliver(batch_df, delivery)

        return _cast_to_binary(messages).writeStream.foreachBatch(write_batch)

    def deliver(self, batch_df: DataFrame, delivery: int) -> None:
        """Publish a micro-batch idempotently, skipping it if the batch ID ``delivery`` is already published."""
        allocator = DirectoryAllocator(batch_df.sparkSession)
        staging_path = allocator.new(self.path, "_draft-")
        write_parquet(batch_df, staging_path)
        if not allocator.rename_new(staging_path, f"{self.path}/delivery={delivery}"):
            allocator.discard(staging_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as binary ``key`` and ``value``, with the batch ID (``delivery``) if streamed."""
        schema = build_struct(key=BINARY, value=BINARY, delivery=LONG)
        if not FileSystemClient(spark).exists(self.path):
            return create_literal_df(spark, schema)
        return read_parquet(spark, self.path, schema)

    def published(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Parse all published JSON messages with ``schema``, keeping their batch ID (``delivery``)."""
        parsed_value = from_json(col("value").cast("string"), schema)
        return (
            self.read(spark)
            .select(parsed_value.alias("row"), "delivery")
            .select("row.*", "delivery")
        )

    def last_published(
        self, spark: SparkSession, schema: StructType, *key: str
    ) -> DataFrame:
        """Return the latest JSON message for each combination of the ``key`` fields."""
        latest_record = max_by(struct(*schema.names), "delivery").alias("newest")
        return (
            self.published(spark, schema)
            .groupBy(*key)
            .agg(latest_record)
            .select("newest.*")
        )


class TopicReplayer:
    """Replays stored messages to a new topic in consecutive, equal-length windows of arrival time.

    Used to test a change to a running stream against recorded traffic. The messages are not modified.
    """

    def __init__(self, messages: DataFrame, path: str, spans: int) -> None:
        self.topic = ParquetTopic(path)
        self.spans = range(spans)
        self._messages = messages
        arrival_micros = unix_micros("arrived_at")
        self._first, last_arrival = (
            messages.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
        )
        self._length = (last_arrival - self._first) // spans + 1
        FileSystemClient(messages.sparkSession).create_folder(path)

    def deliver(self, window_index: int) -> DataFrame:
        """Publish the messages in one time window and return them."""
        start, end = (
            timestamp_micros(lit(self._first + self._length * i))
            for i in (window_index, window_index + 1)
        )
        batch_df = self._messages.filter(
            (col("arrived_at") >= start) & (col("arrived_at") < end)
        )
        ParquetSink(self.topic.path).deliver(batch_df, window_index)
        return batch_df


def _offset_in_range(start: Column | int, end: Column | int) -> Column:
    return (col("msg_offset") >= start) & (col("msg_offset") < end)


def _cast_to_binary(messages: DataFrame) -> DataFrame:
    return messages.select(*[col(name).cast("binary") for name in messages.columns])
