"""Explicit schemas for all messages and tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Topics

MESSAGE_POSITION = build_struct(msg_partition=LONG, msg_offset=LONG)
MESSAGE = build_struct(MESSAGE_POSITION, arrived_at=TIMESTAMP, payload=BINARY)

# Click message fields as (JSON key, column name, data type).
CLICK_FIELDS = (
    ("timestamp", "ts_ms", LONG),
    ("referer", "referer", STRING),
    ("location", "location_url", STRING),
    ("remoteHost", "remote_host", STRING),
    ("partyId", "party_id", STRING),
    ("sessionId", "session_id", STRING),
    ("pageViewId", "page_view_id", STRING),
    ("eventType", "event_type", STRING),
    ("item_id", "item_id", STRING),
    ("item_price", "item_price", INT),
    ("item_url", "item_url", STRING),
    ("basket_price", "basket_price", STRING),
    ("detectedDuplicate", "detected_duplicate", BOOLEAN),
    ("detectedCorruption", "detected_corruption", BOOLEAN),
    ("firstInSession", "first_in_session", BOOLEAN),
    ("userAgentName", "user_agent_name", STRING),
)
CLICK = build_struct(**{column: data_type for _, column, data_type in CLICK_FIELDS})

PURCHASE_NOTIFICATION = build_struct(purchase=INT, item_url=STRING)

# Shop tables

RAW_EVENT = build_struct(
    ts=TIMESTAMP,
    **{
        field.name: INT if field.dataType == BOOLEAN else field.dataType
        for field in CLICK[1:]
    },
    is_deleted=INT,
    loaded_at=TIMESTAMP,
)
HOURLY_KPIS = build_struct(
    ts_start=LONG,
    ts_end=LONG,
    revenue=DOUBLE,
    buyers=LONG,
    purchases=LONG,
    visitors=LONG,
    cr=DOUBLE,
    aov=DOUBLE,
)
WINDOW_KPIS = build_struct(
    start_ts=LONG,
    end_ts=LONG,
    revenue=LONG,
    buyers=LONG,
    visitors=LONG,
    purchases=LONG,
    cr=DOUBLE,
    aov=DOUBLE,
)
STATS_REQUEST = build_struct(request_id=LONG, field_list=STRING, table_name=STRING)

# Published JSON messages

CHANGED_WINDOW = build_struct(
    start_ts=LONG, end_ts=LONG, revenue=LONG, visitors=LONG, purchases=LONG, aov=DOUBLE
)
SERIES_WINDOW = build_struct(
    start_ts=LONG,
    end_ts=LONG,
    revenue=LONG,
    visitors=LONG,
    purchases=LONG,
    cr=DOUBLE,
    aov=DOUBLE,
)
FINAL_WINDOW = build_struct(
    start_ts=LONG,
    end_ts=LONG,
    event_count=LONG,
    revenue=LONG,
    visitors=LONG,
    purchases=LONG,
    aov=DOUBLE,
)
RUNNING_TOTALS = build_struct(
    revenue=DOUBLE,
    archived_purchases=LONG,
    live_purchases=LONG,
    purchases=LONG,
    aov=DOUBLE,
)
ITEM_TOTALS = build_struct(item_url=STRING, messages=LONG, unusable=LONG, units=LONG)
PREDICTION = build_struct(uid=STRING, gender_age=STRING)
AUDIENCE = build_struct(
    arrival_day=DATE,
    gender_age=STRING,
    messages=LONG,
    day_messages=LONG,
    message_share=DOUBLE,
)

# Visits

LINE = build_struct(line=STRING)
LOG_LINE = build_struct(LINE, log_file=STRING)
VISIT_CELL = build_struct(uid=LONG, ts_ms=LONG, url=STRING)
VISIT_RECORD = build_struct(uid=STRING, gender_age=STRING, timestamp_s=LONG, url=STRING)

VISITS = ArrayType(build_struct(timestamp=LONG, url=STRING))
HISTORY = build_struct(uid=STRING, visits=VISITS)
LABELLED_HISTORY = build_struct(uid=STRING, gender_age=STRING, visits=VISITS)
PANEL_HISTORY = build_struct(uid=STRING, gender=STRING, age=STRING, visits=VISITS)
