"""Batch jobs over a bounded read of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.events import clean_clicks
from clickloom.operators.kpis import WINDOW_SECONDS, compute_exact_window_kpis
from clickloom.operators.messages import (
    get_last_complete_day_offsets,
    decode_text_payloads,
)
from clickloom.schemas import SERIES_WINDOW
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.topics import Topic

PREVIEW_MESSAGES = 20


def preview_topic(
    spark: SparkSession, topic: Topic, messages: int = PREVIEW_MESSAGES
) -> None:
    """Print a few messages from a topic as untruncated text."""
    decode_text_payloads(topic.read(spark)).show(messages, truncate=False)


def replay_last_day(topic: Topic, offsets_output: OutputDirectory) -> DataFrame:
    """Return the messages of the last complete UTC day and write their offset ranges to ``offsets_output``."""
    spark = offsets_output.spark
    return topic.read_range(
        spark,
        offsets_output.replace_table(get_last_complete_day_offsets(topic.read(spark))),
    )


def backfill_windows(
    topic: Topic, output: OutputDirectory, width: int = WINDOW_SECONDS
) -> DataFrame:
    """Overwrite ``output`` with exact KPIs for the click topic, one JSON line per window, and return them."""
    window_kpis = compute_exact_window_kpis(
        clean_clicks(topic.read(output.spark, spread=True)), width
    )
    return output.replace_json_lines(window_kpis.select(*SERIES_WINDOW.names))
