"""Tests for streaming queries across multiple micro-batches, restarting from the checkpoint for each run."""

import json
import os
from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from clickloom import schemas, tables
from clickloom.functions.epoch import DAY, HOUR
from clickloom.jobs import compaction, serving
from clickloom.operators.events import clean_clicks
from clickloom.operators.kpis import compute_exact_window_kpis
from clickloom.sources.files import FileSystemClient
from clickloom.sources.store import Transaction
from clickloom.sources.stored_topics import ParquetSink
from clickloom.streaming import figures, ingest
from tests.plain import encode_avro_message
from tests.support import (
    BUY,
    T0,
    VIEW,
    make_click,
    make_event,
    make_df,
    make_history,
    stopping,
    collect_sorted,
    write_table,
)


def sent(spark, sink):
    """Return the sink's parsed JSON messages as one list per non-empty micro-batch."""
    batches = {}
    for row in sink.read(spark).orderBy("delivery", "value").collect():
        batches.setdefault(row.delivery, []).append(json.loads(row.value))
    return list(batches.values())


def window(index, **metrics):
    return {"start_ts": T0 + 600 * index, "end_ts": T0 + 600 * (index + 1), **metrics}


def test_republishes_only_changed_windows(spark, feed, sink, run):
    feed.send(
        make_click(0, BUY, 10),
        make_click(599, party="q"),
        make_click(600),
        make_click(1, BUY, 99, detectedDuplicate=None),
    )
    figures.publish_changed_windows(feed.topic, sink, run).awaitTermination()
    feed.send(make_click(5, BUY, 20))
    with stopping(ParquetSink, "deliver", afterwards=True):
        figures.publish_changed_windows(feed.topic, sink, run).awaitTermination()
    figures.publish_changed_windows(feed.topic, sink, run).awaitTermination()
    assert sent(spark, sink) == [
        [
            window(0, revenue=10, visitors=2, purchases=1, aov=10.0),
            window(1, revenue=0, visitors=1, purchases=0),
        ],
        [window(0, revenue=30, visitors=2, purchases=1, aov=30.0)],
    ]


def test_latest_starting_offset_applies_only_to_first_run(spark, feed, sink, run):
    feed.send(make_click(0, BUY, 1))
    for price in (10, 100, 1000):
        figures.publish_changed_windows(
            feed.topic, sink, replace(run, starting="latest"), 60
        ).awaitTermination()
        feed.send(make_click(0, BUY, price))
    assert [
        (message["end_ts"], message["revenue"]) for [message] in sent(spark, sink)
    ] == [(T0 + 60, 10), (T0 + 60, 110)]


def test_publishes_full_window_series_every_batch(spark, feed, sink, run):
    for payload in (make_click(600, party=None), make_click(0, BUY)):
        feed.send(payload)
        figures.publish_window_series(feed.topic, sink, run).awaitTermination()
    anonymous_window = window(1, revenue=0, visitors=0, purchases=0)
    assert sent(spark, sink) == [
        [anonymous_window],
        [window(0, visitors=1, purchases=1, cr=1.0), anonymous_window],
    ]


def test_checkpoint_cannot_be_shared_between_jobs(feed, sink, run):
    figures.publish_changed_windows(feed.topic, sink, run).awaitTermination()
    with pytest.raises(ValueError, match="holds the progress of"):
        figures.publish_window_series(feed.topic, sink, run)


def test_parquet_sink_cannot_be_shared_between_streams(feed, sink, run):
    feed.send(make_click(0))
    figures.publish_changed_windows(feed.topic, sink, run).awaitTermination()
    new_checkpoint_run = replace(run, progress=f"{run.progress}-new")
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        figures.publish_changed_windows(
            feed.topic, sink, new_checkpoint_run
        ).awaitTermination()


def test_state_partitions_are_configured_per_query(spark, feed, sink, run):
    feed.send(make_click(0))
    query = figures.publish_changed_windows(
        feed.topic, sink, replace(run, state_partitions=2)
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_final_windows_are_published_once_and_evicted_from_state(
    spark, feed, sink, run
):
    batches = [
        [make_click(0, BUY, 1), make_click(HOUR + 599)],
        [make_click(599, BUY, 2), make_click(HOUR + 601)],
        [make_click(1, BUY, 4), make_click(DAY)],
    ]
    for payloads in batches:
        feed.send(*payloads)
        query = figures.publish_final_windows(feed.topic, sink, run)
        query.awaitTermination()
    published = collect_sorted(
        sink.published(spark, schemas.FINAL_WINDOW),
        "start_ts",
        "event_count",
        "revenue",
    )
    assert published == [(T0, 2, 3), (T0 + HOUR, 1, 0), (T0 + HOUR + 600, 1, 0)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_out_of_order_backlog_does_not_drop_on_time_events(spark, feed, sink, run):
    for file_index, hours in enumerate((5, 7, 9, 0)):
        feed.send(make_click(hours * HOUR, BUY, hours + 1), arrived=hours * HOUR)
        os.utime(
            feed.folder / f"{file_index}.parquet", (T0 + file_index, T0 + file_index)
        )
    rate_limited_topic = replace(feed.topic, options={"maxFilesPerTrigger": "1"})
    for _ in range(2):
        figures.publish_final_windows(rate_limited_topic, sink, run).awaitTermination()
    published = collect_sorted(
        sink.published(spark, schemas.FINAL_WINDOW), "start_ts", "revenue"
    )
    assert published == [(T0, 1), (T0 + 5 * HOUR, 6), (T0 + 7 * HOUR, 8)]


def test_streamed_store_totals_match_view_across_ingestion_and_rollup(
    spark, store, feed, sink, run
):
    def ingest_and_roll_up():
        ingest.ingest_clicks(
            feed.topic, store, replace(run, progress=f"{run.progress}-ingest")
        ).awaitTermination()
        compaction.compact(store)
        compaction.purge(store)

    feed.send(make_click(0, BUY, 100), make_click(HOUR, BUY, 10))
    ingest_and_roll_up()
    for price, total in ((1, 111), (1000, 1111)):
        feed.send(make_click(price * 2 * HOUR, BUY, price))
        figures.publish_store_totals(feed.topic, store, sink, run).awaitTermination()
        ingest_and_roll_up()
        assert (
            sent(spark, sink)[-1][0]["revenue"]
            == serving.register_store_stats_view(store).first().revenue
            == total
        )


def test_stream_compacts_small_directories(store, feed, run):
    for _ in range(6):
        feed.send(make_click(0), "{}")
    rate_limited_topic = replace(feed.topic, options={"maxFilesPerTrigger": "1"})
    ingest.ingest_clicks(
        rate_limited_topic, store, replace(run, merge_every=3)
    ).awaitTermination()
    for table in (tables.RAW_EVENTS, tables.UNTIMED_CLICKS):
        assert (store.read(table).count(), len(store.snapshot().folders_of(table))) == (
            6,
            1,
        )


def test_exact_windows_match_batch_result_after_crashes(spark, store, feed, run):
    rng, ids = Random(4), ["a", "b", "c", "", None]

    def run_query():
        figures.maintain_exact_windows(feed.topic, store, run).awaitTermination()

    feed.send(make_click(-600, BUY))
    for crash_after_commit in (True, False, True):
        event_times = rng.choices([0, 600, 1200, 90 * DAY], k=25)
        event_types = rng.choices([BUY, VIEW], k=25)
        pairs = zip(event_times, event_types)
        feed.send(
            *[
                make_click(*pair, rng.choice([5, None]), *rng.choices(ids, k=2))
                for pair in pairs
            ]
        )
        with stopping(Transaction, "commit", afterwards=crash_after_commit):
            run_query()
        run_query()
        assert collect_sorted(store.read(tables.WINDOW_METRICS)) == collect_sorted(
            compute_exact_window_kpis(clean_clicks(feed.topic.read(spark)))
        )


def test_totals_keep_initial_baseline_across_rollup(spark, sink, run, tmp_path):
    for part, archived_revenue in enumerate([100.0, 110.0]):
        events = [
            make_event(0, BUY, 10, session=""),
            make_event(0, BUY, 99, is_deleted=1),
        ]
        write_table(tmp_path / "raw" / f"{part}.parquet", schemas.RAW_EVENT, events)
        raw_events_df = spark.readStream.schema(schemas.RAW_EVENT).parquet(
            str(tmp_path / "raw")
        )
        hourly_df = make_df(
            spark, schemas.HOURLY_KPIS, [{"revenue": archived_revenue, "purchases": 4}]
        )
        figures.publish_totals(raw_events_df, hourly_df, sink, run).awaitTermination()
    counts = {"archived_purchases": 4, "live_purchases": 1, "purchases": 5}
    assert sent(spark, sink) == [
        [{"revenue": 110.0, **counts, "aov": 22.0}],
        [{"revenue": 120.0, **counts, "aov": 24.0}],
    ]


def test_republishes_only_changed_items(spark, feed, sink, run):
    for purchases in ([("a", 2), ("b", "3")], [("a", -1)]):
        feed.send(
            *[
                json.dumps({"item_url": item, "purchase": units})
                for item, units in purchases
            ]
        )
        figures.publish_purchase_totals(feed.topic, sink, run).awaitTermination()
    published = collect_sorted(sink.published(spark, schemas.ITEM_TOTALS))
    assert published == [("a", 1, 0, 2, 0), ("a", 2, 0, 1, 1), ("b", 1, 1, 0, 0)]


@pytest.mark.parametrize(
    ("job", "good", "kept", "rejects"),
    [
        (ingest.ingest_clicks, make_click(0), tables.RAW_EVENTS, tables.UNTIMED_CLICKS),
        (
            ingest.ingest_visit_records,
            encode_avro_message(1, "u", "F", 1, ""),
            tables.CONSUMED_RECORDS,
            tables.UNREADABLE_RECORDS,
        ),
    ],
    ids=["clicks", "records"],
)
def test_each_message_is_ingested_or_quarantined_exactly_once(
    store, feed, run, job, good, kept, rejects
):
    for crash_after_commit in (False, True):
        feed.send(good, b"{}")
        with stopping(Transaction, "commit", afterwards=crash_after_commit):
            job(feed.topic, store, run).awaitTermination()
        job(feed.topic, store, run).awaitTermination()
    assert collect_sorted(store.read(kept), "msg_offset") == [(0,), (2,)]
    assert collect_sorted(store.read(rejects), "msg_offset", "payload") == [
        (1, b"{}"),
        (3, b"{}"),
    ]


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(store, feed, run):
    feed.send(make_click(0))
    for checkpoint_dir in (run.progress, f"{run.progress}-new"):
        ingest.ingest_clicks(
            feed.topic, store, replace(run, progress=checkpoint_dir)
        ).awaitTermination()
    assert store.read(tables.RAW_EVENTS).count() == 2


@pytest.mark.parametrize(
    ("job", "message", "row"),
    [
        (ingest.ingest_purchases, {"purchase": 2, "item_url": "a"}, (2, "a")),
        (
            ingest.ingest_histories,
            make_history("u", "http://a.example/", "mailto:x"),
            ("u", ["a.example", None]),
        ),
    ],
    ids=["purchases", "histories"],
)
def test_decoded_rows_are_appended_once(spark, feed, run, tmp_path, job, message, row):
    for _ in range(2):
        feed.send(json.dumps(message))
        job(feed.topic, str(tmp_path / "table"), run).awaitTermination()
    assert collect_sorted(spark.read.parquet(str(tmp_path / "table"))) == [
        (0, 0, *row),
        (1, 1, *row),
    ]


def test_partially_written_batch_is_not_published(spark, sink):
    with stopping(FileSystemClient, "rename_new"):
        sink.deliver(
            make_df(spark, schemas.build_struct(value=schemas.BINARY), [[b"{}"]]), 0
        )
    assert sink.read(spark).isEmpty()
