"""Read and write Kafka topics with the Spark connector ``org.apache.spark:spark-sql-kafka-0-10``."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from clickloom.schemas import MESSAGE
from clickloom.sources.literals import create_literal_df
from clickloom.sources.topics import OffsetRanges, StartingOffsets

# The connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed ``Topic`` and ``Sink``. ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        skipping: OffsetRanges | None = None,
        spread: bool = False,
    ) -> DataFrame:
        """Read the topic as a batch. Partitions are append-only, so each is read from the end of its skipped range."""
        positions = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
        }
        if skipping:
            # The connector requires an offset for every partition. Count them by planning a read with one task each.
            num_partitions = self._load(
                spark.read, **positions, minPartitions="1"
            ).rdd.getNumPartitions()
            start_offsets = dict.fromkeys(range(num_partitions), _EARLIEST_OFFSET) | {
                partition: end for partition, (_, end) in skipping.items()
            }
            positions["startingOffsets"] = json.dumps({self.name: start_offsets})
        reader = (
            spark.read.option("minPartitions", spark.sparkContext.defaultParallelism)
            if spread
            else spark.read
        )
        return self._load(reader, **positions)

    def read_range(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        """Read the given offset ranges, one per topic partition, by pushing them down to the broker."""
        offset_ranges = ranges.collect()
        if not offset_ranges:
            return create_literal_df(spark, MESSAGE)
        return self._load(
            spark.read,
            assign=json.dumps(
                {self.name: [row.msg_partition for row in offset_ranges]}
            ),
            startingOffsets=json.dumps(
                {
                    self.name: {
                        row.msg_partition: row.start_offset for row in offset_ranges
                    }
                }
            ),
            endingOffsets=json.dumps(
                {
                    self.name: {
                        row.msg_partition: row.end_offset for row in offset_ranges
                    }
                }
            ),
        )

    def stream(
        self, spark: SparkSession, progress: str, starting: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. Spark itself stores the starting offsets in the checkpoint directory."""
        return self._load(
            spark.readStream, subscribe=self.name, startingOffsets=starting
        )

    def in_arrival_order(self) -> KafkaTopic:
        """Return a copy without ``maxOffsetsPerTrigger``, so that micro-batches follow arrival order.

        The limit takes the same fraction of every partition's backlog, regardless of message timestamps.
        """
        options = {
            key: value
            for key, value in self.options.items()
            if key.lower() != "maxoffsetspertrigger"
        }
        return KafkaTopic(self.servers, self.name, options)

    def write(self, messages: DataFrame) -> None:
        """Write a batch with at-least-once semantics: a retried task resends its messages."""
        messages.write.format("kafka").options(**self._settings(topic=self.name)).save()

    def writer(
        self, messages: DataFrame, get_stream_id: Callable[[], str]
    ) -> DataStreamWriter:
        """Return a stream writer with at-least-once semantics: a replayed micro-batch resends its messages."""
        return messages.writeStream.format("kafka").options(
            **self._settings(topic=self.name)
        )

    def _settings(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **positions: str
    ) -> DataFrame:
        kafka_df = reader.format("kafka").options(**self._settings(**positions)).load()
        return kafka_df.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
        )
