"""End-to-end CLI tests, from argument parsing to printed output."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import clickloom
from clickloom.cli import build_parser, main
from clickloom.commands import COMMANDS
from clickloom.functions.epoch import DAY, HOUR
from clickloom.operators.records import VISIT_V2
from clickloom.plans.catalog import REPORTS
from clickloom.schemas import CHANGED_WINDOW, PREDICTION
from clickloom.tables import LOADED_EVENTS, VISIT_RECORDS, VISIT_STORE
from tests.plain import encode_avro_message
from tests.support import BUY, T0, make_click, make_history, collect_sorted


@pytest.fixture
def command(spark, capsys):
    def run_command(name, /, **options):
        main(
            [
                name,
                *[
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out

    return run_command


def run_export(command, output_dir):
    files = Path(command("current", output=output_dir).strip()).glob("*.txt")
    return [
        json.loads(line)
        for line in sorted(
            line for file in files for line in file.read_text().splitlines()
        )
    ]


def test_lists_all_reports_with_descriptions(command):
    descriptions = dict(line.split(": ", 1) for line in command("reports").splitlines())
    assert descriptions.keys() == REPORTS.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"clickloom {name}" in capsys.readouterr().out


def test_report_is_printed_and_saved(spark, command, sample_data, tmp_path):
    assert "cutoff_ts" in command(
        "report", name="latest_full_hour", data=sample_data, output=tmp_path
    )
    assert spark.read.parquet(command("current", output=tmp_path).strip()).count() == 1


def test_click_pipeline_end_to_end(command, store, feed, run, tmp_path):
    feed.send(
        make_click(0, BUY, 10, referer="http://a.example/"), make_click(HOUR, BUY, 5)
    )
    command(
        "ingest-clicks",
        topic=feed.folder,
        store=store.root,
        progress=run.progress,
        raw="clicks",
    )
    assert int(command("compact", store=store.root, raw="clicks")) == T0 + HOUR
    command(
        "write-referers", store=store.root, raw="clicks", output=tmp_path / "referers"
    )
    assert "http://a.example/" in command(
        "referer-hits", output=tmp_path / "referers", start=T0, end=T0 + 1
    )
    assert command("purge", store=store.root, raw="clicks") in command(
        "unreferenced", store=store.root
    )
    assert json.loads(
        command("stats", store=store.root, raw="clicks", fields="revenue")
    ) == {"revenue": 15.0}
    request = {
        "fields": "ts_start,revenue",
        "view": "hourly_archive",
        "output": tmp_path / "answers",
    }
    command("request-fields", store=store.root, raw="clicks", **request)
    assert run_export(command, tmp_path / "answers") == [
        {"ts_start": T0, "revenue": 10.0}
    ]
    with pytest.raises(ValueError, match="belongs to a store"):
        path_options = {
            "raw_path": f"{store.root}/clicks",
            "hourly_path": tmp_path,
            "sink": tmp_path / "sink",
        }
        command("stream-file-totals", progress=tmp_path / "totals", **path_options)


def test_kpi_updates_and_hourly_event_load(spark, command, store, feed, sink, run):
    feed.send(make_click(70, BUY, 10))
    command(
        "kpi-updates",
        topic=feed.folder,
        sink=sink.path,
        progress=run.progress,
        width=60,
    )
    assert collect_sorted(sink.last_published(spark, CHANGED_WINDOW, "start_ts")) == [
        (T0 + 60, T0 + 120, 10, 1, 1, 10.0)
    ]
    command("load-events", topic=feed.folder, store=store.root, due=T0 + DAY)
    assert store.read(LOADED_EVENTS).count() == 1


def test_replay_day_republishes_previous_day(spark, command, feed, sink, tmp_path):
    feed.send("yesterday")
    feed.send("today", arrived=DAY)
    command(
        "replay-day",
        topic=feed.folder,
        sink=sink.path,
        positions=tmp_path / "positions",
    )
    assert collect_sorted(sink.read(spark), "value") == [(b"yesterday",)]


def test_stats_raises_for_missing_store(command, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store"):
        command("stats", store=tmp_path / "mistyped", fields="revenue")


def test_loads_upserts_and_exports_visit_logs(command, store, tmp_path):
    log_path = tmp_path / "visits.tsv"
    log_path.write_text("5\t1\thttp://old\n5\t2\thttp://new\n6\t3\thttp://other\n")
    command(
        "load-visits",
        path=log_path,
        store=store.root,
        modulus=4,
        remainder=1,
        max_versions=1,
    )
    assert collect_sorted(store.read(VISIT_STORE), "url") == [("http://new",)]
    command("upsert-visits", path=log_path, store=store.root, modulus=4, remainder=2)
    assert "http://other" in command("show", store=store.root, kind="visit_store")
    command("export-histories", store=store.root, output=tmp_path / "histories")
    assert run_export(command, tmp_path / "histories") == [
        {"uid": "5", "visits": [{"timestamp": 2000, "url": "http://new"}]},
        {"uid": "6", "visits": [{"timestamp": 3000, "url": "http://other"}]},
    ]


def test_histories_round_trip_through_flat_records(command, tmp_path):
    visits = [
        {"timestamp": -1000, "url": ""},
        *[{"timestamp": 5000, "url": "http://я.example/\n"}] * 2,
    ]
    original = {"uid": "u", "gender_age": "F:18-24", "visits": visits}
    (tmp_path / "histories.json").write_text(json.dumps(original))
    command(
        "export-records", path=tmp_path / "histories.json", output=tmp_path / "records"
    )
    records_path = command("current", output=tmp_path / "records").strip()
    command("regroup-records", path=records_path, output=tmp_path / "regrouped")
    assert run_export(command, tmp_path / "regrouped") == [original]


def test_publishes_and_loads_records(spark, command, store, sink, tmp_path):
    export_path = tmp_path / "export.json"
    schema_path = tmp_path / "visit.avsc"
    export_path.write_text(
        '{"uid": "u", "gender_age": "F", "timestamp_s": 1, "url": ""}\n'
    )
    schema_path.write_text(VISIT_V2.to_json())
    command(
        "publish-records",
        path=export_path,
        schema_path=schema_path,
        schema_id=7,
        sink=sink.path,
        folder=tmp_path,
    )
    assert collect_sorted(sink.read(spark), "value") == [
        (encode_avro_message(7, "u", "F", 1, ""),)
    ]
    command("load-records", path=export_path, store=store.root)
    assert collect_sorted(store.read(VISIT_RECORDS)) == [("u", "F", 1, "")]


def test_model_trained_from_json_lines_scores_in_subprocess(
    spark, command, feed, sink, run, tmp_path
):
    rows = [
        make_history("u", "http://a.example/", gender_age="a"),
        make_history("v", "http://b.example/", gender_age="b"),
    ]
    (tmp_path / "train.json").write_text(
        "\n".join([*map(json.dumps, rows), "not JSON", '{"gender_age": "a"}'])
    )
    command(
        "train",
        path=tmp_path / "train.json",
        model_path=tmp_path / "model",
        max_iter=10,
    )
    assert "|1.0 " in command(
        "evaluate", path=tmp_path / "train.json", model_path=tmp_path / "model"
    )
    feed.send(json.dumps(rows[1]))
    options = [
        f"--model-path={tmp_path}/model",
        f"--topic={feed.folder}",
        f"--sink={sink.path}",
    ]
    arguments = [
        sys.executable,
        "-m",
        "clickloom",
        "score-stream",
        *options,
        f"--progress={run.progress}",
    ]
    subprocess.run(
        arguments, cwd=Path(clickloom.__file__).parents[1], check=True, timeout=300
    )
    assert collect_sorted(sink.last_published(spark, PREDICTION, "uid")) == [("v", "b")]
