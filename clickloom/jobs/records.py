"""Validate, publish and load JSON Lines exports of labelled visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from clickloom.functions.avro import RecordSchema, encode_message
from clickloom.operators.records import (
    ERROR_OUTCOMES,
    OUTCOMES,
    validate_lines,
    version_name,
)
from clickloom.schemas import LONG, STRING, build_struct
from clickloom.sources.files import FileSystemClient
from clickloom.sources.literals import create_literal_df
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table
from clickloom.sources.text_files import read_json_lines
from clickloom.sources.topics import Sink
from clickloom.sources.workspace import temporary_table
from clickloom.tables import VISIT_RECORDS


def validate_export(lines: DataFrame, quarantine: OutputDirectory) -> DataFrame:
    """Quarantine lines that match neither schema version and return the line count per outcome."""
    outcome = col("outcome")
    rejected_line = when(outcome.isin(*ERROR_OUTCOMES), col("line"))
    with temporary_table(
        validate_lines(lines).select(outcome, rejected_line.alias("line")), "checked"
    ) as validated_df:
        quarantine.replace_table(validated_df.filter(outcome.isin(*ERROR_OUTCOMES)))
        counts = validated_df.agg(
            *[count_if(outcome == name) for name in OUTCOMES]
        ).first()
    return create_literal_df(
        lines.sparkSession,
        build_struct(outcome=STRING, line_count=LONG),
        zip(OUTCOMES, counts),
    )


def publish_export(
    lines: DataFrame, schema: RecordSchema, sink: Sink, output_dir: str
) -> None:
    """Publish the lines that conform to the schema as binary messages.

    The schema is written to ``schemas/<id>.avsc`` under ``output_dir`` before any message referencing it is sent.
    Invalid lines are written to ``rejected`` under the same directory.
    """
    spark = lines.sparkSession
    outcome = col("outcome")
    _register_schema(
        FileSystemClient(spark), schema, f"{output_dir}/schemas/{schema.schema_id}.avsc"
    )
    value = when(outcome == version_name(schema), encode_message(schema))
    rejected_line = when(outcome.isin(*ERROR_OUTCOMES), col("line"))
    encoded_df = validate_lines(lines, [schema]).select(
        outcome, value.alias("value"), rejected_line.alias("line")
    )
    with temporary_table(encoded_df, "checked") as validated_df:
        OutputDirectory(spark, f"{output_dir}/rejected").replace_table(
            validated_df.filter(outcome.isin(*ERROR_OUTCOMES)).drop("value")
        )
        sink.write(validated_df.filter(outcome == version_name(schema)).select("value"))


def load_export(path: str, store: Store, table: Table = VISIT_RECORDS) -> None:
    """Atomically append the JSON records under ``path`` to a table, ignoring unknown fields."""
    with store.transaction() as transaction:
        transaction.append(table, read_json_lines(store.spark, path, table.schema))


def _register_schema(fs: FileSystemClient, schema: RecordSchema, path: str) -> None:
    """Register the schema under its ID. Reassigning an ID is an error, as it would make earlier messages unreadable."""
    if (
        RecordSchema.from_json(schema.schema_id, fs.first_text(path, schema.to_json()))
        != schema
    ):
        raise ValueError(
            f"schema id {schema.schema_id} already stands for another schema, see {path}"
        )
