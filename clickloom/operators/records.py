"""Validate and decode labelled visit records from JSON lines and binary messages, in both schema versions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    lit,
    schema_of_variant,
    try_multiply,
    when,
)
from pyspark.sql.types import LongType, StringType, VariantType

from clickloom.functions.avro import (
    LONG,
    STRING,
    RecordSchema,
    has_schema_id,
    with_decoded_record,
)
from clickloom.functions.epoch import millis_to_seconds
from clickloom.functions.evaluation import with_pushdown_barrier
from clickloom.functions.json_text import CORRUPT_RECORD_COLUMN, with_parsed_json
from clickloom.schemas import build_struct

# The two versions differ only in the timestamp field: milliseconds in v1, seconds in v2.
VISIT_V1 = RecordSchema(
    1,
    "visit",
    (("uid", STRING), ("gender_age", STRING), ("timestamp", LONG), ("url", STRING)),
)
VISIT_V2 = RecordSchema(
    2,
    "visit",
    (("uid", STRING), ("gender_age", STRING), ("timestamp_s", LONG), ("url", STRING)),
)
VISIT_VERSIONS = (VISIT_V2, VISIT_V1)

SKIPPED = "skipped"
ERROR_OUTCOMES = ("broken", "missing_field", "wrong_type")
OUTCOMES = (SKIPPED, "version_2", "version_1", *ERROR_OUTCOMES)

_SPARK_TYPES = {STRING: StringType(), LONG: LongType()}

# Matches Spark's string representation of a JSON array, object, boolean or number.
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'


def version_name(schema: RecordSchema) -> str:
    """Return the outcome label for lines that conform to ``schema``."""
    return f"version_{schema.schema_id}"


def validate_lines(
    lines: DataFrame, schemas: Sequence[RecordSchema] = VISIT_VERSIONS
) -> DataFrame:
    """Add each line's validation ``outcome`` and one column per schema field, null unless the JSON type matches.

    The outcome is ``skipped`` if the line does not start with a brace, the version name of the first matching schema,
    or else one of ``ERROR_OUTCOMES``. Types are not coerced: a number is not a string, and ``"5"`` is not a long.
    """
    line = col("line")
    parsed = col("_object")
    variants = col("_exact")
    fields = dict(field for schema in schemas for field in schema.fields)
    string_fields = [name for name, avro_type in fields.items() if avro_type == STRING]
    parsed_lines = with_parsed_json(
        lines,
        "_object",
        line,
        build_struct(
            **{name: _SPARK_TYPES[avro_type] for name, avro_type in fields.items()}
        ),
    )

    # Spark coerces any JSON value to a string. Reparse the few possibly affected lines as variants to preserve types.
    needs_reparse = reduce(
        or_,
        (parsed[name].rlike(_NON_STRING_JSON_PATTERN) for name in string_fields),
        parsed[CORRUPT_RECORD_COLUMN].isNotNull(),
    )
    reparsed = from_json(
        when(needs_reparse, line), build_struct(**dict.fromkeys(fields, VariantType()))
    )
    values = {name: parsed[name] for name in fields} | {
        name: when(
            variants.isNull() | (schema_of_variant(variants[name]) == "STRING"),
            parsed[name],
        )
        for name in string_fields
    }
    is_present = {
        name: parsed[name].isNotNull() | variants[name].try_cast("string").isNotNull()
        for name in fields
    }

    outcome = when(~line.startswith("{"), SKIPPED).when(parsed.isNull(), "broken")
    for schema in schemas:
        outcome = outcome.when(
            _all_of(col(name).isNotNull() for name, _ in schema.fields),
            version_name(schema),
        )
    for schema in schemas:
        outcome = outcome.when(
            _all_of(is_present[name] for name, _ in schema.fields), "wrong_type"
        )
    typed_lines = parsed_lines.withColumn(
        "_exact", with_pushdown_barrier(reparsed)
    ).withColumns(values)
    return typed_lines.withColumn(
        "outcome", with_pushdown_barrier(outcome.otherwise("missing_field"))
    ).drop("_object", "_exact")


def parse_valid_visit_records(lines: DataFrame) -> DataFrame:
    """Parse valid records of either version into ``uid``, ``gender_age``, ``timestamp`` (milliseconds) and ``url``."""
    outcome = col("outcome")
    timestamp_ms = when(
        outcome == version_name(VISIT_V2), try_multiply("timestamp_s", lit(1000))
    ).when(outcome == version_name(VISIT_V1), col("timestamp"))
    visits = validate_lines(lines).select(
        "uid", "gender_age", timestamp_ms.alias("timestamp"), "url"
    )
    return visits.filter(col("timestamp").isNotNull())


def decode_visit_messages(messages: DataFrame) -> DataFrame:
    """Decode binary messages of either version and add the v2 fields. ``schema_id`` is null if decoding fails."""
    payload = col("payload")
    visit = col("visit")
    schema_id = col("schema_id")
    writer_schema_id = coalesce(
        *[
            when(has_schema_id(payload, schema), schema.schema_id)
            for schema in VISIT_VERSIONS
        ]
    )
    raw_ts = visit["timestamp_s"]
    # Avro does not encode field names, so both versions can be decoded in one pass.
    decoded = with_decoded_record(messages, "visit", payload, VISIT_V2.fields)
    return decoded.withColumn(
        "schema_id", when(visit.isNotNull(), writer_schema_id)
    ).select(
        *messages.columns,
        schema_id,
        "visit.uid",
        "visit.gender_age",
        when(schema_id == VISIT_V1.schema_id, millis_to_seconds(raw_ts))
        .otherwise(raw_ts)
        .alias("timestamp_s"),
        "visit.url",
    )


def count_by_class(records: DataFrame) -> DataFrame:
    """Count records, non-null user IDs, non-null timestamps and distinct users per class."""
    return records.groupBy("gender_age").agg(
        count("*").alias("row_count"),
        count("uid").alias("uid_count"),
        count("timestamp_s").alias("timed_count"),
        count_distinct("uid").alias("users"),
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
