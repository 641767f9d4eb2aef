"""Test the batch jobs that load and export files. The malformed lines are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from clickloom.functions.epoch import DAY, HOUR
from clickloom.jobs import event_load, records, referers, snapshots, visit_log
from clickloom.operators.histories import build_histories, summarize_histories
from clickloom.operators.records import VISIT_V1, VISIT_V2, validate_lines
from clickloom.plans.records import visit_records_consume, visit_records_publish
from clickloom.schemas import LINE, MESSAGE, RAW_EVENT
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Transaction
from clickloom.sources.text_files import read_lines
from clickloom.tables import LOADED_EVENTS, REJECTED_EVENTS, REJECTED_LINES
from tests import plain
from tests.support import (
    BUY,
    T0,
    make_click,
    make_event,
    make_df,
    messages,
    get_physical_plan,
    run_duckdb_query,
    stopping,
    collect_sorted,
    write_table,
)

VISIT = {
    "uid": "u",
    "gender_age": "F:18-24",
    "timestamp_s": 5,
    "url": "http://a.example/",
}


@pytest.fixture
def output(spark, tmp_path):
    return OutputDirectory(spark, str(tmp_path / "output"))


def read_output_lines(output):
    """Return sorted (directory name, line) pairs for all text files in the current output version."""
    files = Path(output.current().path).rglob("*.txt")
    return sorted(
        (file.parent.name, line)
        for file in files
        for line in file.read_text().splitlines()
    )


def test_hourly_loads_ingest_each_message_exactly_once(spark, store, feed):
    def run_load(due_seconds):
        event_load.load_events(feed.topic, store, T0 + due_seconds)
        return collect_sorted(
            event_load.build_load_report(store.snapshot()),
            "run_ts",
            "loaded",
            "rejected",
        )

    assert (run_load(1800), store.snapshot().version) == ([], 0)
    feed.send(make_click(0, unknown="field"), '{"cut\noff', arrived=1799)
    feed.send(make_click(0), arrived=1800)
    with stopping(Transaction, "commit"):
        run_load(1800)
    assert (
        run_load(1800)
        == run_load(1800)
        == run_load(HOUR)
        == run_load(-HOUR)
        == [(T0 + 1800, 1, 1)]
    )
    assert run_load(DAY) == [(T0 + 1800, 1, 1), (T0 + HOUR + 1800, 1, 0)]
    assert store.snapshot().version == 2
    assert collect_sorted(store.read(LOADED_EVENTS), "msg_offset", "party_id") == [
        (0, "p"),
        (2, "p"),
    ]
    assert collect_sorted(store.read(REJECTED_EVENTS), "payload") == [(b'{"cut\noff',)]


def test_late_message_is_ingested_exactly_once_by_next_load(store, feed):
    def append_and_load(offset, arrived):
        [message] = messages([make_click(0)], arrived)
        write_table(
            feed.folder / f"{offset}.parquet",
            MESSAGE,
            [message | {"msg_offset": offset}],
        )
        event_load.load_events(feed.topic, store, T0 + 1800)
        [(_, *committed_range)] = store.snapshot().marks["events.loaded_offsets"]
        return [
            loaded_offset
            for (loaded_offset,) in collect_sorted(
                store.read(LOADED_EVENTS), "msg_offset"
            )
        ], committed_range

    assert append_and_load(10, arrived=0) == ([10], [10, 11])
    assert append_and_load(12, arrived=5) == ([10, 12], [10, 11])
    assert append_and_load(13, arrived=HOUR) == ([10, 12], [10, 11])
    assert append_and_load(14, arrived=9) == ([10, 12, 14], [10, 11])
    assert append_and_load(11, arrived=1799) == ([10, 11, 12, 14], [10, 13])
    assert append_and_load(7, arrived=-HOUR) == ([7, 10, 11, 12, 14], [10, 13])
    event_load.load_events(feed.topic, store, T0 + DAY)
    report = collect_sorted(
        event_load.build_load_report(store.snapshot()), "run_ts", "loaded"
    )
    assert report == [(T0 - 1800, 1), (T0 + 1800, 4), (T0 + HOUR + 1800, 1)]
    assert store.snapshot().marks["events.loaded_offsets"] == [[0, 10, 15]]


def test_click_file_load_appends_events_and_quarantines_invalid_lines(store, tmp_path):
    file = tmp_path / "clicks.json"
    file.write_bytes(b" \t\n\n")
    event_load.load_click_files(str(file), store)
    assert not (tmp_path / "store").exists()
    file.write_bytes(
        f' {make_click(0, BUY, 5, unknown=1)} \r\n{make_click(1, BUY, "5")}\r{{}}\n[1]\n{{"cut'.encode()
    )
    for _ in range(2):
        event_load.load_click_files(str(file), store)
    expected_per_load = [(T0 * 1000, 5), (T0 * 1000 + 1000, None), (None, None)]
    assert collect_sorted(store.read(LOADED_EVENTS), "ts_ms", "item_price") == [
        row for row in expected_per_load for _ in range(2)
    ]
    assert collect_sorted(store.read(REJECTED_LINES).distinct()) == [
        ("[1]", f"file:{file}"),
        ('{"cut', f"file:{file}"),
    ]


def test_backfill_overwrites_json_lines_output(feed, output):
    for payload in (make_click(0, BUY, 6), make_click(600)):
        feed.send(payload)
        snapshots.backfill_windows(feed.topic, output)
    assert [line for _, line in read_output_lines(output)] == [
        f'{{"start_ts":{T0},"end_ts":{T0 + 600},"revenue":6,"visitors":1,"purchases":1,"cr":1.0,"aov":6.0}}',
        f'{{"start_ts":{T0 + 600},"end_ts":{T0 + 1200},"revenue":0,"visitors":1,"purchases":0,"cr":0.0}}',
    ]


def test_topic_preview_is_not_truncated(spark, feed, capsys):
    feed.send("x" * 500)
    snapshots.preview_topic(spark, feed.topic)
    assert "x" * 500 in capsys.readouterr().out


def test_replay_selects_by_offset_and_records_offset_ranges(spark, feed, output):
    for arrived in (-1, -1, 0, -1, -5, -1, DAY):
        feed.send("message", arrived=arrived)
    assert collect_sorted(
        snapshots.replay_last_day(feed.topic, output), "msg_offset"
    ) == [(2,), (4,)]
    assert collect_sorted(spark.read.parquet(output.current().path)) == [
        (0, 2, 6),
        (1, 6, 6),
    ]


def test_referers_are_partitioned_by_month_sorted_and_pruned_by_time_range(
    spark, output
):
    events = [
        make_event(day * DAY + second, referer="r")
        for second in (9, 1, 5)
        for day in (40, 0, -1, 3)
    ]
    referers.write_referers(make_df(spark, RAW_EVENT, [make_event(99 * DAY)]), output)
    referers_df = referers.write_referers(make_df(spark, RAW_EVENT, events), output)
    files = sorted(Path(output.current().path).rglob("*.parquet"))
    assert {file.parent.name for file in files} == {
        f"year_month={month}" for month in (202502, 202503, 202504)
    }
    for file in files:
        timestamps = pq.read_table(file)["ts"].to_pylist()
        assert (
            timestamps == sorted(timestamps)
            and pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
        )
    hits_df = referers.count_referer_hits(referers_df, T0 - DAY + 5, T0 + 9)
    assert collect_sorted(hits_df) == [("r", 4, T0 - DAY + 5, T0 + 5)]
    [partition_filters] = [
        line
        for line in get_physical_plan(hits_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert ">= 202502" in partition_filters and "<= 202503" in partition_filters


def test_log_lines_are_sharded_or_quarantined(spark, output, tmp_path):
    log_path = tmp_path / "logs" / "day" / "a.tsv"
    log_path.parent.mkdir(parents=True)
    log_path.write_bytes(
        b"-78\t1.0019\thttp://a\r\n+01\t2\thttp://b\n -\t3\thttp://c \n"
    )
    lines_df = read_lines(spark, str(tmp_path / "logs"))
    visit_log.write_shards(lines_df, output)
    assert read_output_lines(output) == [
        ("shard=1", "1\thttp://b\t2000"),
        ("shard=178", "-78\thttp://a\t1001"),
    ]
    visit_log.quarantine_rejects(lines_df, output)
    assert collect_sorted(spark.read.parquet(output.current().path)) == [
        (f"file:{log_path}", "anonymous", " -\t3\thttp://c ")
    ]


def test_invalid_records_are_quarantined(spark, sink, output, tmp_path):
    invalid_records = [
        ("broken", "{oops"),
        ("missing_field", "{}"),
        ("wrong_type", json.dumps(VISIT | {"uid": 1})),
    ]
    lines_df = make_df(
        spark,
        LINE,
        [[json.dumps(VISIT)], ["# comment"], *[[line] for _, line in invalid_records]],
    )
    records.validate_export(lines_df, output)
    records.publish_export(lines_df, VISIT_V2, sink, str(tmp_path))
    for quarantine in (output, OutputDirectory(spark, str(tmp_path / "rejected"))):
        assert (
            collect_sorted(spark.read.parquet(quarantine.current().path))
            == invalid_records
        )
    assert collect_sorted(sink.read(spark), "value") == [
        (plain.encode_avro_message(2, *VISIT.values()),)
    ]
    assert json.loads((tmp_path / "schemas" / "2.avsc").read_text())["id"] == 2
    with pytest.raises(ValueError, match="another schema"):
        records.publish_export(
            lines_df, replace(VISIT_V1, schema_id=2), sink, str(tmp_path)
        )


def test_validation_distinguishes_quoted_strings_from_other_json_types(spark):
    values = ["7", "-1.50", "1e999", "true", "[1]", '{"a":1}']
    lines = [
        json.dumps(VISIT).replace('"u"', value)
        for value in values + [json.dumps(text) for text in values]
    ]
    validated_rows = validate_lines(
        make_df(spark, LINE, [[line] for line in lines])
    ).collect()
    expected = [("wrong_type", None)] * len(values) + [
        ("version_2", text) for text in values
    ]
    assert [(row.outcome, row.uid) for row in validated_rows] == expected


def test_published_messages_match_reference_encoder(spark, any_data):
    expected = []
    json_objects = run_duckdb_query(
        any_data, "FROM visit_records WHERE line LIKE '{%' AND json_valid(line)"
    )
    for line in json_objects["line"].to_pylist():
        values = [json.loads(line).get(name) for name in VISIT]
        if [type(value) for value in values] == [str, str, int, str] and -(
            2**63
        ) <= values[2] < 2**63:
            expected.append((*values, plain.encode_avro_message(2, *values).hex()))
    assert collect_sorted(visit_records_publish(spark, any_data)) == sorted(expected)


def test_consumed_records_match_reference_decoder(spark, any_data):
    expected = [
        (message["msg_partition"], message["msg_offset"], *visit)
        for message in run_duckdb_query(any_data, "FROM record_topic").to_pylist()
        if (visit := plain.decode_visit_message(message["payload"]))
    ]
    assert collect_sorted(visit_records_consume(spark, any_data)) == sorted(expected)


def make_bot_visits(spark):
    """Build 250,000 out-of-order visits for one user over three days, with each visit appearing twice."""
    timestamp_ms = col("id") * 7919 % 125_000 * 2000 - 5000
    return spark.range(250_000).select(
        lit("robot").alias("uid"),
        lit("F").alias("gender_age"),
        timestamp_ms.alias("timestamp"),
        lit("x").alias("url"),
    )


def test_bot_history_is_written_as_single_sorted_array(spark, output):
    histories_df = output.replace_table(build_histories(make_bot_visits(spark)))
    [timestamps] = (
        histories_df.select("visits.timestamp").toArrow()["timestamp"].to_pylist()
    )
    assert timestamps == [i // 2 * 2000 - 5000 for i in range(250_000)]
    assert collect_sorted(summarize_histories(histories_df)) == [
        ("robot", "F", 250_000, -5000, "x", timestamps[-1], "x")
    ]
    assert "Aggregate" not in get_physical_plan(summarize_histories(histories_df))


def test_oversized_history_error_identifies_user(spark):
    with pytest.raises(Exception, match="history of user robot does not fit"):
        build_histories(make_bot_visits(spark), max_bytes=2**20).collect()
