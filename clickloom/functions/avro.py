"""Encode and decode flat records as framed Avro messages using built-in Spark expressions.

The wire format is a zero magic byte, a four-byte big-endian schema ID and the Avro binary-encoded record.
Unlike ``from_avro``, the decoder needs no extra JAR and rejects trailing bytes and invalid UTF-8.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    decode,
    expr,
    is_valid_utf8,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from clickloom.functions.evaluation import with_pushdown_barrier

STRING = "string"
LONG = "long"

_HEADER_BYTES = 5
_MAX_VARINT_BYTES = 10

# SQL expressions that decode a varint from ``_window`` (one character per byte). Each byte holds seven bits, least
# significant first, and a cleared continuation bit ends the varint. The tenth byte can hold only one bit.
_BYTE_EXPRS = [
    f"ascii(substring(_window, {i + 1}, 1))" for i in range(_MAX_VARINT_BYTES)
]
_IS_LAST_BYTE_EXPRS = [f"{byte} < 128" for byte in _BYTE_EXPRS[:-1]] + [
    f"{_BYTE_EXPRS[-1]} < 2"
]
_VARINT_WIDTH_EXPR = (
    "CASE "
    + " ".join(
        f"WHEN {is_last} THEN {i + 1}" for i, is_last in enumerate(_IS_LAST_BYTE_EXPRS)
    )
    + " END"
)
_ZIGZAG_EXPR = " | ".join(
    f"if(_width > {i}, shiftleft({byte} & 127L, {7 * i}), 0L)"
    for i, byte in enumerate(_BYTE_EXPRS)
)


@dataclass(frozen=True)
class RecordSchema:
    """A registered Avro record schema. Fields are (name, type) pairs and must be non-nullable strings or longs."""

    schema_id: int
    name: str
    fields: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        unsupported = [
            name for name, field_type in self.fields if field_type not in (STRING, LONG)
        ]
        if unsupported:
            raise ValueError(
                f"only string and long fields are supported, unlike {', '.join(unsupported)}"
            )

    @classmethod
    def from_json(cls, schema_id: int, schema_json: str) -> RecordSchema:
        """Parse a schema from the contents of an ``.avsc`` file."""
        definition = json.loads(schema_json)
        name = ".".join(
            part for part in (definition.get("namespace"), definition["name"]) if part
        )
        return cls(
            schema_id,
            name,
            tuple((field["name"], field["type"]) for field in definition["fields"]),
        )

    def to_json(self) -> str:
        """Serialize the schema as ``.avsc`` JSON, with the schema ID as an extra attribute."""
        fields = [
            {"name": name, "type": field_type} for name, field_type in self.fields
        ]
        return json.dumps(
            {
                "type": "record",
                "name": self.name,
                "id": self.schema_id,
                "fields": fields,
            }
        )

    @property
    def header(self) -> bytes:
        """The message header: the magic byte followed by the schema ID."""
        return b"\0" + self.schema_id.to_bytes(4, "big")


def encode_message(schema: RecordSchema) -> Column:
    """Encode the columns named by the schema's fields as a framed message, or return null if any is null."""
    parts = [lit(schema.header)]
    for name, field_type in schema.fields:
        if field_type == LONG:
            parts.append(_encode_long(col(name)))
        else:
            parts += [
                _encode_long(octet_length(name).cast("long")),
                col(name).cast("binary"),
            ]
    return concat(*parts)


def has_schema_id(payload: Column, schema: RecordSchema) -> Column:
    """Check whether the payload starts with the magic byte and the schema's ID."""
    return substring(payload, 1, _HEADER_BYTES) == lit(schema.header)


def with_decoded_record(
    messages: DataFrame,
    output_col: str,
    payload: Column,
    fields: Sequence[tuple[str, str]],
) -> DataFrame:
    """Decode the message body into the struct column ``output_col``; null if it is malformed or has trailing bytes."""
    cursor = col("_cursor")
    long_value = col("_number")
    payload_size = octet_length(payload)
    df = messages.withColumn("_cursor", lit(_HEADER_BYTES + 1))
    is_valid = cursor == payload_size + 1
    for index, (_, field_type) in enumerate(fields):
        df = _read_long(df, payload)
        if field_type == LONG:
            df = df.withColumn(f"_field{index}", long_value)
        else:
            length = when(long_value.between(0, payload_size), long_value.cast("int"))
            string_value = substring(payload, cursor, length).cast("string")
            df = df.withColumns(
                {f"_field{index}": string_value, "_cursor": cursor + length}
            )
            is_valid &= is_valid_utf8(f"_field{index}")
    record = struct(
        *[col(f"_field{index}").alias(field) for index, (field, _) in enumerate(fields)]
    )
    return df.select(
        *messages.columns,
        with_pushdown_barrier(when(is_valid, record)).alias(output_col),
    )


def _encode_long(value: Column) -> Column:
    """Encode a long as a zigzag varint: seven bits per byte, least significant first, plus a continuation bit."""
    zigzag = shiftleft(value, 1).bitwiseXOR(shiftright(value, 63))

    def encode_hex_byte(shift: Column) -> Column:
        bits = call_function("shiftrightunsigned", zigzag, shift)
        return lpad(
            F.hex(
                when(shiftright(bits, 7) == 0, bits).otherwise(
                    bits.bitwiseAND(0x7F) + 0x80
                )
            ),
            2,
            "0",
        )

    hex_bytes = transform(
        sequence(lit(0), F.length(F.bin(zigzag)) - 1, lit(7)), encode_hex_byte
    )
    return unhex(
        when(shiftright(zigzag, 7) == 0, F.hex(zigzag)).otherwise(
            array_join(hex_bytes, "")
        )
    )


def _read_long(df: DataFrame, payload: Column) -> DataFrame:
    """Decode the long at ``_cursor`` into ``_number`` and advance the cursor. An invalid varint nulls the cursor.

    Bytes beyond the payload read as zero, so a truncated varint leaves the cursor past the end of the payload.
    """
    cursor = col("_cursor")
    zigzag = col("_zigzag")
    long_value = shiftrightunsigned(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))
    return (
        df.withColumn(
            "_window",
            decode(substring(payload, cursor, _MAX_VARINT_BYTES), "ISO-8859-1"),
        )
        .withColumn("_width", expr(_VARINT_WIDTH_EXPR))
        .withColumn("_zigzag", with_pushdown_barrier(expr(_ZIGZAG_EXPR)))
        .withColumns({"_number": long_value, "_cursor": cursor + col("_width")})
    )
