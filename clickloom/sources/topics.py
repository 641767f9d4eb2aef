"""Source and sink protocols for message topics, implemented in ``kafka`` and ``stored_topics``.

Every topic is read as ``schemas.MESSAGE``. Published messages have a ``value`` and an optional ``key``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import batched
from operator import and_
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

StartingOffsets = Literal["earliest", "latest"]

# Maps each partition to its start offset (inclusive) and end offset (exclusive).
OffsetRanges = Mapping[int, tuple[int, int]]


class Topic(Protocol):
    """A message source that supports batch and streaming reads."""

    def read(
        self,
        spark: SparkSession,
        skipping: OffsetRanges | None = None,
        spread: bool = False,
    ) -> DataFrame:
        """Read all messages up to the latest offset as a bounded batch, excluding the ranges in ``skipping``.

        ``spread`` hints that the messages will be parsed next, which can benefit from more tasks than partitions.
        """

    def read_range(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        """Read the messages in ``[start_offset, end_offset)`` for each ``msg_partition`` in ``ranges``."""

    def stream(
        self, spark: SparkSession, progress: str, starting: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. ``starting`` only applies when the checkpoint directory ``progress`` is new."""

    def in_arrival_order(self) -> Topic:
        """Return a variant of this topic that never streams a pending message after one that arrived later."""


class Sink(Protocol):
    """A message sink that supports batch and streaming writes."""

    def write(self, messages: DataFrame) -> None:
        """Publish one batch of messages."""

    def writer(
        self, messages: DataFrame, stream_id: Callable[[], str]
    ) -> DataStreamWriter:
        """Return a stream writer for ``messages``. ``stream_id`` returns the query ID once the query has started."""


def outside_offset_ranges(ranges: OffsetRanges | None) -> Column:
    """Build a predicate that excludes the given offset ranges and can be pushed down to skip Parquet row groups."""
    partition = col("msg_partition")
    offset = col("msg_offset")
    terms = [
        (partition != key) | (offset < start) | (offset >= end)
        for key, (start, end) in (ranges or {}).items()
    ]
    # Combine the predicates pairwise to keep the expression tree shallow, even with thousands of partitions.
    while len(terms) > 1:
        terms = [reduce(and_, pair) for pair in batched(terms, 2)]
    return terms[0] if terms else lit(True)
