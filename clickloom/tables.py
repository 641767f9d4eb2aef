"""Definitions and default names of the tables that the jobs maintain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    least,
    lit,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from clickloom import schemas
from clickloom.functions.epoch import DAY, floor_to, utc_day
from clickloom.schemas import INT, LONG, STRING, build_struct
from clickloom.sources.store import Table

VISIT_BUCKETS = 32

_LIVE_PARTITION = "live"

# The years 2000 to 2099 in epoch seconds. Partition dates are clamped to this range so bad data cannot add partitions
# without bound.
_VALID_EPOCH_RANGE = (946_684_800, 4_102_444_799)


def _date_partition(seconds: Column, days: int) -> Column:
    earliest, latest = (lit(bound) for bound in _VALID_EPOCH_RANGE)
    return utc_day(
        floor_to(least(greatest(seconds, earliest), latest), days * DAY)
    ).cast("string")


def deleted_partition(seconds: Column) -> Column:
    """Return the raw table partition for soft-deleted rows with the given timestamp in epoch seconds."""
    return concat(lit("deleted-"), _date_partition(seconds, days=1))


def live_rows(part: str) -> bool:
    """Return whether a raw table partition holds live rows."""
    return part == _LIVE_PARTITION


def _raw_event_partition() -> Column:
    return when(
        col("is_deleted") == 1, deleted_partition(unix_seconds("ts"))
    ).otherwise(_LIVE_PARTITION)


def _visit_bucket() -> Column:
    return pmod(xxhash64("uid"), lit(VISIT_BUCKETS)).cast("string")


# Live rows have their own small partition, the only one the rollup and the view scan. Soft-deleted rows are partitioned
# by UTC day, so recomputation can prune partitions and a purge can drop them whole. Rows ingested from a topic include
# their source partition and offset.
RAW_EVENTS = Table(
    "raw_events",
    build_struct(schemas.RAW_EVENT, schemas.MESSAGE_POSITION),
    _raw_event_partition,
)
UNTIMED_CLICKS = Table("untimed_clicks", schemas.MESSAGE)

HOURLY_ARCHIVE = Table("hourly_archive", schemas.HOURLY_KPIS)
# The same table plus ``run_ts``, which identifies the nightly run that wrote each row and is null for other jobs' rows.
HOURLY_ARCHIVE_BY_RUN = Table(
    HOURLY_ARCHIVE.name, build_struct(build_struct(run_ts=LONG), schemas.HOURLY_KPIS)
)
NIGHTLY_RUNS = Table("nightly_runs", build_struct(run_ts=LONG, cutoff_ts=LONG))

LOADED_EVENTS = Table(
    "events", build_struct(schemas.MESSAGE_POSITION, schemas.CLICK, run_ts=LONG)
)
REJECTED_EVENTS = Table("rejected_events", build_struct(schemas.MESSAGE, run_ts=LONG))
REJECTED_LINES = Table("rejected_lines", schemas.LOG_LINE)

WINDOW_METRICS = Table(
    "window_figures",
    schemas.WINDOW_KPIS,
    lambda: _date_partition(col("start_ts"), days=28),
)

# ``writer`` identifies the stream that wrote a cell from a visit log, or marks a batch write. Imported cells have none.
VISIT_STORE = Table(
    "visit_store",
    build_struct(schemas.VISIT_CELL, writer=STRING),
    _visit_bucket,
    order=("uid", "ts_ms"),
)

VISIT_RECORDS = Table("visit_records", schemas.VISIT_RECORD)
CONSUMED_RECORDS = Table(
    "consumed_records",
    build_struct(
        schemas.MESSAGE_POSITION, build_struct(schema_id=INT), schemas.VISIT_RECORD
    ),
)
UNREADABLE_RECORDS = Table("unreadable_records", schemas.MESSAGE)

PREDICTIONS = Table(
    "predictions",
    build_struct(schemas.MESSAGE_POSITION, schemas.PREDICTION, model_version=INT),
)

ALL_TABLES = (
    RAW_EVENTS,
    UNTIMED_CLICKS,
    HOURLY_ARCHIVE_BY_RUN,
    NIGHTLY_RUNS,
    LOADED_EVENTS,
    REJECTED_EVENTS,
    REJECTED_LINES,
    WINDOW_METRICS,
    VISIT_STORE,
    VISIT_RECORDS,
    CONSUMED_RECORDS,
    UNREADABLE_RECORDS,
    PREDICTIONS,
)


def get_table(name: str) -> Table:
    """Look up a table by its default name."""
    tables_by_name = {table.name: table for table in ALL_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"there is no table {name}; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]
