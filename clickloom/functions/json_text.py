"""Permissive parsing and simple serialization of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json, try_parse_json, when
from pyspark.sql.types import StructType

from clickloom.functions.evaluation import with_pushdown_barrier
from clickloom.schemas import STRING, build_struct

# Extra field on each parsed object; non-null when a schema field had a type mismatch.
CORRUPT_RECORD_COLUMN = "_flaw"

_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the struct column ``output_col``; null if it is not a valid JSON object.

    Unknown keys are ignored, and a type mismatch nulls only the affected field. ``from_json`` does not distinguish
    type mismatches from malformed JSON and may return partial results for the latter, so the few rows it flags
    as corrupt are validated by a second, strict parser.
    """
    parsed = col(output_col)
    is_object = text.rlike(r"\A\s*\{") & try_parse_json(text).isNotNull()
    parsed_df = df.withColumn(
        output_col,
        with_pushdown_barrier(
            from_json(
                text,
                build_struct(schema, **{CORRUPT_RECORD_COLUMN: STRING}),
                _STRICT_JSON_OPTIONS,
            )
        ),
    )
    return parsed_df.withColumn(
        output_col,
        with_pushdown_barrier(
            when(parsed[CORRUPT_RECORD_COLUMN].isNull() | is_object, parsed)
        ),
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, preserving their order and omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})
