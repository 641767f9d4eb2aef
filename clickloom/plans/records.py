"""Reports on individual labelled visit records, serialised as JSON Lines or binary messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from clickloom.functions.avro import with_decoded_record
from clickloom.jobs.records import validate_export, load_export, publish_export
from clickloom.operators.histories import build_histories, summarize_histories
from clickloom.operators.records import (
    VISIT_V2,
    count_by_class,
    parse_valid_visit_records,
)
from clickloom.plans.work_area import JobContext
from clickloom.sources.text_files import read_lines
from clickloom.streaming.ingest import ingest_visit_records
from clickloom.tables import CONSUMED_RECORDS, VISIT_RECORDS


def visit_records_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's lines by matching schema version or validation error.

    Run this check before publishing. Lines that do not start with an opening brace are ``skipped``, and invalid lines
    are quarantined.
    """
    ctx = JobContext(spark, data_dir)
    return validate_export(ctx.table("visit_records", spread=True), ctx.output)


def visit_records_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export as binary messages and return each message with its decoded fields.

    Only lines that match schema version 2 without type coercion are published. Each message consists of a zero magic
    byte, the schema ID and the Avro-encoded record. ``message_hex`` contains these bytes in hexadecimal.
    """
    ctx = JobContext(spark, data_dir)
    publish_export(
        read_lines(spark, ctx.text_files("visit_records")),
        VISIT_V2,
        ctx.sink,
        ctx.scratch,
    )
    published = with_decoded_record(
        ctx.sink.read(spark), "visit", col("value"), VISIT_V2.fields
    )
    return published.select("visit.*", lower(F.hex("value")).alias("message_hex"))


def visit_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a table and count records and users per class.

    Loading is more permissive than publishing: every JSON object is accepted, with null for missing fields and
    timestamps of the wrong type. ``uid_count`` and ``timed_count`` measure record completeness.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    load_export(ctx.text_files("visit_records"), store)
    return count_by_class(store.read(VISIT_RECORDS))


def visit_records_regroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the export's records into browsing histories and return each one's visit count and first and last visit.

    Timestamps from both schema versions are normalised to milliseconds. Histories are written in the training
    schema, one per user and label, with visits ordered by timestamp and URL.
    """
    ctx = JobContext(spark, data_dir)
    histories = build_histories(
        parse_valid_visit_records(ctx.table("visit_records", spread=True))
    )
    return summarize_histories(ctx.output.replace_table(histories))


def visit_records_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream binary records of both schema versions into a table and return it, with all timestamps in seconds.

    Messages with an unknown schema ID, invalid UTF-8, a truncated payload or trailing bytes are quarantined.
    """
    ctx = JobContext(spark, data_dir)
    store = ctx.store()
    ingest_visit_records(ctx.topic("record_topic"), store, ctx.run).awaitTermination()
    return store.read(CONSUMED_RECORDS)
