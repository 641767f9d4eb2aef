"""Load click events into the event table, either hourly from a topic or from JSON Lines files."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    btrim,
    coalesce,
    col,
    count_if,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import HOUR, floor_to, timestamp_literal
from clickloom.operators.joins import Lookup
from clickloom.operators.messages import decode_clicks
from clickloom.schemas import LONG, MESSAGE_POSITION, STRING, build_struct
from clickloom.sources.store import Snapshot, Store, Table
from clickloom.sources.text_files import read_lines
from clickloom.sources.topics import OffsetRanges, Topic, outside_offset_ranges
from clickloom.tables import LOADED_EVENTS, REJECTED_EVENTS, REJECTED_LINES

logger = logging.getLogger(__name__)

# Loads are scheduled this many seconds past every UTC hour.
LOAD_OFFSET_SECONDS = 30 * 60

# The dump stores each payload as a JSON string to preserve malformed and multiline payloads.
_DUMP_SCHEMA = build_struct(MESSAGE_POSITION, arrived_us=LONG, payload=STRING)


def next_load_time(arrived_at: Column) -> Column:
    """Return the first scheduled load time strictly after ``arrived_at``, in epoch seconds."""
    return floor_to(unix_seconds(arrived_at) - LOAD_OFFSET_SECONDS, HOUR) + (
        HOUR + LOAD_OFFSET_SECONDS
    )


def load_events(
    topic: Topic,
    store: Store,
    due: int | None = None,
    events: Table = LOADED_EVENTS,
    rejects: Table = REJECTED_EVENTS,
) -> None:
    """Run all pending hourly loads scheduled up to ``due`` (epoch seconds, default now) in a single pass.

    New messages are staged in a JSON Lines dump. Valid JSON objects are then appended to ``events`` and the rest
    to ``rejects``. Each message is processed exactly once, even if it appears after its scheduled load has run.

    Progress is tracked as one contiguous offset range per partition and committed with the rows. The few messages
    loaded beyond an offset gap are deduplicated against both tables by partition and offset.
    """
    as_of = int(time.time()) if due is None else due
    last_due = as_of - (as_of - LOAD_OFFSET_SECONDS) % HOUR
    offsets_key = f"{events.name}.loaded_offsets"
    arrived_at = col("arrived_at")
    with store.transaction() as transaction:
        committed_ranges = {
            partition: (start, end)
            for partition, start, end in transaction.marks.get(offsets_key, [])
        }

        def read_untracked_offsets() -> DataFrame:
            loaded_df, rejected_df = (
                transaction.read(table).select(*MESSAGE_POSITION.names)
                for table in (events, rejects)
            )
            return (
                loaded_df.union(rejected_df)
                .dropna()
                .filter(outside_offset_ranges(committed_ranges))
            )

        pending_messages = topic.read(store.spark, skipping=committed_ranges).filter(
            arrived_at < timestamp_literal(last_due)
        )
        position = struct(*MESSAGE_POSITION.names).alias("position")
        processed_offsets = Lookup(
            read_untracked_offsets().select(position), "position"
        )
        new_messages = processed_offsets.join_to(
            pending_messages.select("*", position), spread_by=["msg_offset"], how="anti"
        )
        if new_messages.isEmpty():
            logger.info("No new messages for the load due at %d", last_due)
            return
        dump_path = store.files.new(f"{store.root}/{events.name}", "_dump-")
        try:
            clicks = decode_clicks(
                _round_trip_json_dump(new_messages, dump_path)
            ).withColumn("run_ts", next_load_time(arrived_at))
            transaction.append_or_reject(events, rejects, clicks, col("readable"))
        finally:
            store.files.discard(dump_path)
        extended_ranges = _extend_offset_ranges(
            committed_ranges, read_untracked_offsets()
        )
        transaction.marks[offsets_key] = sorted(
            [partition, *offsets] for partition, offsets in extended_ranges.items()
        )


def load_click_files(
    path: str,
    store: Store,
    events: Table = LOADED_EVENTS,
    rejects: Table = REJECTED_LINES,
) -> None:
    """Atomically append click events from a JSON Lines file or directory to the event table.

    Unknown fields are ignored and type mismatches become null. All standard line endings are supported. Blank lines
    are skipped, and other lines that are not valid JSON objects are written to ``rejects`` with their file name.
    """
    lines = read_lines(store.spark, path, separator=None).filter(
        btrim("line", lit(" \t")) != ""
    )
    if not lines.isEmpty():
        null_metadata_cols = dict.fromkeys(
            [*MESSAGE_POSITION.names, "run_ts"], lit(None)
        )
        clicks = decode_clicks(lines.withColumn("payload", col("line"))).withColumns(
            null_metadata_cols
        )
        with store.transaction() as transaction:
            transaction.append_or_reject(events, rejects, clicks, col("readable"))


def build_load_report(
    snapshot: Snapshot, events: Table = LOADED_EVENTS, rejects: Table = REJECTED_EVENTS
) -> DataFrame:
    """Summarize each load: loaded and rejected counts, plus the time range and total price of the loaded events."""
    loaded_df = snapshot.read(events).select(
        "run_ts", "ts_ms", "item_price", lit(True).alias("accepted")
    )
    rejected_df = snapshot.read(rejects).select("run_ts", lit(False).alias("accepted"))
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("run_ts")
        .agg(
            count_if("accepted").alias("loaded"),
            count_if(~col("accepted")).alias("rejected"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            coalesce(F.sum("item_price"), lit(0)).alias("price_sum"),
        )
    )


def _extend_offset_ranges(
    committed_ranges: OffsetRanges, offsets_df: DataFrame
) -> OffsetRanges:
    """Extend each partition's range with contiguous offsets. New partitions start at their lowest offset."""
    partition = col("msg_partition")
    edge = col("edge")
    end_offsets = map_from_arrays(
        lit(list(committed_ranges)), lit([end for _, end in committed_ranges.values()])
    ).cast("map<long, long>")
    new_offsets = offsets_df.filter(
        coalesce(col("msg_offset") >= end_offsets[partition], lit(True))
    )

    # Gaps and islands: offset n has edges n and n + 1. Consecutive offsets share an edge, so unshared edges bound a range.
    edges = new_offsets.select(
        partition,
        posexplode(array("msg_offset", col("msg_offset") + 1)).alias("side", "edge"),
    )
    boundaries = (
        edges.groupBy(partition, edge)
        .agg(avg("side").alias("side"))
        .filter(col("side").isin(0, 1))
    )
    first_ranges = boundaries.groupBy(partition).agg(
        F.min(edge), F.min(when(col("side") == 1, edge))
    )
    extended_ranges = dict(committed_ranges)
    for partition_id, start, end in first_ranges.collect():
        committed_start, committed_end = committed_ranges.get(
            partition_id, (start, start)
        )
        extended_ranges[partition_id] = committed_start, (
            end if start == committed_end else committed_end
        )
    return extended_ranges


def _round_trip_json_dump(messages: DataFrame, dump_path: str) -> DataFrame:
    """Write the messages as JSON Lines and read them back with an explicit schema."""
    arrived_us = unix_micros("arrived_at").alias("arrived_us")
    messages.select(
        *MESSAGE_POSITION.names, arrived_us, col("payload").cast("string")
    ).write.json(dump_path)
    dump_df = messages.sparkSession.read.schema(_DUMP_SCHEMA).json(
        dump_path, mode="FAILFAST"
    )
    return dump_df.withColumn("arrived_at", timestamp_micros("arrived_us"))
