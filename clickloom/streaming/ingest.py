"""Streaming ingestion jobs that store each message exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickloom import tables
from clickloom.functions.urls import extract_visit_domains
from clickloom.jobs.visit_store import stage_upsert
from clickloom.operators.events import to_raw_events
from clickloom.operators.messages import decode_histories, decode_purchases
from clickloom.operators.records import decode_visit_messages
from clickloom.operators.versions import MAX_VERSIONS
from clickloom.operators.visit_log import UserSample
from clickloom.schemas import MESSAGE_POSITION
from clickloom.sources.store import Snapshot, Store, Table, Transaction
from clickloom.sources.topics import Topic
from clickloom.streaming.runs import StreamConfig


def ingest_clicks(
    topic: Topic,
    store: Store,
    run: StreamConfig,
    raw: Table = tables.RAW_EVENTS,
    rejects: Table = tables.UNTIMED_CLICKS,
) -> StreamingQuery:
    """Ingest the click topic into the raw event table. Messages without a valid timestamp go to ``rejects``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        appended = transaction.append_or_reject(
            raw, rejects, to_raw_events(batch_df), col("ts").isNotNull()
        )
        end_offsets = get_ingested_offsets(transaction, raw)
        for partition, max_offset in (
            appended.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        ):
            end_offsets[partition] = max(
                max_offset + 1, end_offsets.get(partition, max_offset)
            )
        transaction.marks[_offsets_progress_key(raw)] = sorted(
            map(list, end_offsets.items())
        )

    return run.commit(
        "click ingest",
        run.read(topic),
        store,
        process_batch,
        [raw.narrowed_to(tables.live_rows), rejects],
    )


def ingest_visit_records(
    topic: Topic,
    store: Store,
    run: StreamConfig,
    records: Table = tables.CONSUMED_RECORDS,
    rejects: Table = tables.UNREADABLE_RECORDS,
) -> StreamingQuery:
    """Ingest binary visit records of either version using the newer schema. Undecodable records go to ``rejects``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        transaction.append_or_reject(
            records, rejects, batch_df, col("schema_id").isNotNull()
        )

    return run.commit(
        "record ingest",
        decode_visit_messages(run.read(topic)),
        store,
        process_batch,
        [records, rejects],
    )


def ingest_purchases(
    topic: Topic, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append purchase events to a table as typed rows."""
    return run.append("purchase ingest", decode_purchases(run.read(topic)), table_path)


def ingest_histories(
    topic: Topic, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append the ``uid`` and visited ``domains`` of each browsing history to a table."""
    domains = extract_visit_domains(col("visits")).alias("domains")
    histories = decode_histories(run.read(topic)).select(
        *MESSAGE_POSITION.names, "uid", domains
    )
    return run.append("history ingest", histories, table_path)


def ingest_visit_log(
    lines: DataFrame,
    store: Store,
    run: StreamConfig,
    sample: UserSample = UserSample(),
    max_versions: int = MAX_VERSIONS,
    table: Table = tables.VISIT_STORE,
) -> StreamingQuery:
    """Upsert a stream of log lines into the versioned table. The result is independent of batching and line order.

    After each micro-batch, the table matches the result of running ``upsert_visits`` on all lines received so far.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        stage_upsert(
            transaction, table, batch_df, sample, max_versions, run.stream_id()
        )

    return run.commit(
        "visit log ingest", lines.select("line"), store, process_batch, [table]
    )


def get_ingested_offsets(
    snapshot: Snapshot, raw: Table = tables.RAW_EVENTS
) -> dict[int, int]:
    """Return the exclusive end offset ingested into the raw table for each partition of the click topic."""
    return dict(snapshot.marks.get(_offsets_progress_key(raw), []))


def _offsets_progress_key(raw: Table) -> str:
    return f"{raw.name}.ingested_offsets"
