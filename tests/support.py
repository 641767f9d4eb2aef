"""Helpers for building test data and comparing results."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.schemas import MESSAGE
from clickloom.sources.dataset import TABLE_SCHEMAS
from clickloom.sources.stored_topics import ParquetTopic

# 2025-03-01 00:00 UTC
T0 = 1_740_787_200
BUY = "itemBuyEvent"
VIEW = "itemViewEvent"


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping(owner, method, *, call=1, afterwards=False):
    """Inject a crash before the given method call (after it if ``afterwards``) and assert that the block raises."""
    original, calls = getattr(owner, method), []

    def inject_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def to_datetime(epoch_seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def make_event(
    offset_seconds,
    kind=VIEW,
    price=None,
    party="p",
    session="s",
    loaded=None,
    **overrides,
):
    """Build a clean, non-deleted raw event row timestamped ``offset_seconds`` after T0."""
    flags = {"detected_duplicate": 0, "detected_corruption": 0, "is_deleted": 0}
    timestamps = {
        "ts": to_datetime(T0 + offset_seconds),
        "loaded_at": to_datetime(T0 + (offset_seconds if loaded is None else loaded)),
    }
    return (
        {
            "event_type": kind,
            "item_price": price,
            "party_id": party,
            "session_id": session,
        }
        | flags
        | timestamps
        | overrides
    )


def make_click(
    offset_seconds, kind=VIEW, price=None, party="p", session="s", **overrides
):
    """Build the JSON payload of a clean click message timestamped ``offset_seconds`` after T0."""
    flags = {"detectedDuplicate": False, "detectedCorruption": False}
    fields = {
        "eventType": kind,
        "item_price": price,
        "partyId": party,
        "sessionId": session,
    }
    return json.dumps(
        {"timestamp": (T0 + offset_seconds) * 1000} | fields | flags | overrides
    )


def make_history(uid, *urls, **overrides):
    return {
        "uid": uid,
        "visits": [{"timestamp": n, "url": url} for n, url in enumerate(urls)],
    } | overrides


def messages(payloads, arrived=0, first_offset=0):
    """Build topic rows across two partitions, all arriving ``arrived`` seconds after T0."""
    return [
        {
            "msg_partition": offset % 2,
            "msg_offset": offset,
            "arrived_at": to_datetime(T0 + arrived),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_arrow_table(schema, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(folder, **rows_by_table):
    """Write each dataset table as a directory of two Parquet files. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.get(name, []))
        if name in ("shop_topic", "visit_topic"):
            table = table.set_column(
                schema.names.index("payload"),
                "payload",
                table["payload"].cast(pa.string()),
            )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(table[: len(table) // 2], table_dir / "a.parquet")
        pq.write_table(table[len(table) // 2 :], table_dir / "b.parquet")
    return str(folder)


class FakeTopic:
    """A Parquet-backed topic that tests can append messages to."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.topic = ParquetTopic(str(folder))
        self.sent = 0

    def send(self, *payloads, arrived=0):
        staging_path = Path(
            write_table(
                self.folder / "_draft", MESSAGE, messages(payloads, arrived, self.sent)
            )
        )
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(payloads)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats to 12 significant digits."""

    def normalize_rows(table):
        rows = [
            [f"{v:.12g}" if isinstance(v, float) else v for v in row.values()]
            for row in table.to_pylist()
        ]
        return sorted(rows, key=repr)

    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    assert normalize_rows(actual) == normalize_rows(expected)


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def unreadable(*files):
    """Temporarily corrupt the files so that reads fail, and restore them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in files:
        file.write_text("made unreadable for the test")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def get_physical_plan(df):
    """Return the physical plan with untruncated filter and column lists."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
