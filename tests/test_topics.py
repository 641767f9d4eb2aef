"""Kafka topic tests that run without a broker, so they check only the options and columns passed to Spark."""

import json
from types import SimpleNamespace

import pytest

from clickloom.schemas import BINARY, TIMESTAMP, INT, LONG, MESSAGE, build_struct
from clickloom.sources.addresses import open_sink, open_topic
from clickloom.sources.kafka import KafkaTopic
from clickloom.sources.stored_topics import ParquetSink, ParquetTopic
from tests.support import to_datetime, make_df, collect_sorted

TOPIC = KafkaTopic(
    "a.example:9092,b.example:9092", "clicks", {"maxOffsetsPerTrigger": "10"}
)


class ReaderWriterSpy:
    """Test double for Spark readers and writers that records the configured format and options."""

    def __init__(self, df=None):
        self.rows, self.given = df, {}

    def options(self, **options):
        self.given |= options
        return self

    def option(self, key, value):
        return self.options(**{key: value})

    def format(self, name):
        return self.options(format=name)

    def load(self):
        return self.rows


@pytest.fixture
def reader(spark):
    schema = build_struct(value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP)
    return ReaderWriterSpy(make_df(spark, schema, [(b"{}", 3, 17, to_datetime(0))]))


def test_parses_topic_and_sink_uris():
    assert open_topic(f"kafka://{TOPIC.servers}/clicks", TOPIC.options) == TOPIC
    assert (open_topic("/topics/a"), open_sink("/topics/b")) == (
        ParquetTopic("/topics/a"),
        ParquetSink("/topics/b"),
    )
    with pytest.raises(ValueError, match="servers/topic"):
        open_sink("kafka://a.example:9092")


def test_stream_uses_common_message_schema(reader):
    messages_df = TOPIC.stream(SimpleNamespace(readStream=reader), "progress", "latest")
    assert (messages_df.schema, collect_sorted(messages_df.drop("arrived_at"))) == (
        MESSAGE,
        [(3, 17, b"{}")],
    )
    assert reader.given == {
        "format": "kafka",
        "kafka.bootstrap.servers": TOPIC.servers,
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }


def test_offset_range_is_pushed_down_to_broker(spark, reader):
    ranges_df = make_df(
        spark,
        build_struct(msg_partition=LONG, start_offset=LONG, end_offset=LONG),
        [(3, 10, 20)],
    )
    TOPIC.read_range(SimpleNamespace(read=reader), ranges_df)
    range_options = [
        json.loads(reader.given[key])["clicks"]
        for key in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert range_options == [[3], {"3": 10}, {"3": 20}]


def test_read_sets_starting_offsets_past_skipped_range(reader):
    reader.rows = reader.rows.repartition(3)
    TOPIC.read(SimpleNamespace(read=reader), skipping={1: (5, 17)})
    assert json.loads(reader.given["startingOffsets"]) == {
        "clicks": {"0": -2, "1": 17, "2": -2}
    }


def test_writer_targets_configured_topic():
    options = TOPIC.writer(
        SimpleNamespace(writeStream=ReaderWriterSpy()), lambda: "any stream"
    ).given
    assert (
        options["format"],
        options["kafka.bootstrap.servers"],
        options["topic"],
    ) == ("kafka", TOPIC.servers, "clicks")
