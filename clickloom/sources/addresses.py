"""Topics and sinks by address: ``kafka://servers/topic``, or the path of a folder."""

from __future__ import annotations

from collections.abc import Mapping

from clickloom.sources.kafka import KafkaTopic
from clickloom.sources.stored_topics import ParquetSink, ParquetTopic
from clickloom.sources.topics import Sink, Topic

KAFKA_SCHEME = "kafka://"


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return the topic for an address. ``options`` are passed to Spark's reader."""
    return _parse_kafka_address(address, options) or ParquetTopic(
        address, options or {}
    )


def open_sink(address: str, options: Mapping[str, str] | None = None) -> Sink:
    """Return the sink for an address. ``options`` are passed to Spark's Kafka writer."""
    return _parse_kafka_address(address, options) or ParquetSink(address)


def _parse_kafka_address(
    address: str, options: Mapping[str, str] | None
) -> KafkaTopic | None:
    if not address.startswith(KAFKA_SCHEME):
        return None
    servers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, got {address}")
    return KafkaTopic(servers, topic_name, options or {})
