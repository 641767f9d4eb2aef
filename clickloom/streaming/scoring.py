"""Streaming inference on browsing histories using the saved classifier. This module does no training."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.epoch import utc_day
from clickloom.functions.json_text import to_json_object
from clickloom.operators.messages import decode_histories
from clickloom.profiles.evaluation import compute_label_distribution
from clickloom.profiles.features import with_domains
from clickloom.profiles.model import ProfileModel
from clickloom.schemas import AUDIENCE, MESSAGE_POSITION
from clickloom.sources.outputs import Edition, OutputDirectory
from clickloom.sources.store import Store, Table, Transaction
from clickloom.sources.topics import Sink, Topic
from clickloom.streaming.runs import StreamConfig
from clickloom.tables import PREDICTIONS


def score_messages(messages: DataFrame, model: ProfileModel) -> DataFrame:
    """Add a ``predicted_label`` to every message. Malformed messages are scored as empty histories."""
    return model.score(with_domains(decode_histories(messages)))


def publish_predictions(
    model_path: str, topic: Topic, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    """Publish one JSON message with ``uid`` and ``gender_age`` per history.

    Messages are keyed by source partition and offset so that consumers can deduplicate Kafka redeliveries.
    """
    scored = score_messages(run.read(topic), ProfileModel.load(run.spark, model_path))
    key = to_json_object(*MESSAGE_POSITION.names)
    value = to_json_object("uid", _gender_age_column())
    return run.send(
        "published predictions",
        scored.select(key.alias("key"), value.alias("value")),
        sink,
    )


def publish_audience(
    model_path: str, topic: Topic, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    """Publish a day's updated distribution of predicted labels whenever a new history arrives on that day."""
    model = ProfileModel.load(run.spark, model_path)
    scored = score_messages(run.read(topic), model).withColumn(
        "arrival_day", utc_day(unix_seconds("arrived_at"))
    )
    # The state has one counter per label. Sort the labels to keep the state layout stable after retraining.
    labels = sorted(model.labels)
    audience = compute_label_distribution(scored, "arrival_day", labels).toDF(
        *AUDIENCE.names
    )
    return run.publish(f"audience by {', '.join(labels)}", audience, sink, "update")


def store_predictions(
    model_path: str,
    topic: Topic,
    store: Store,
    run: StreamConfig,
    table: Table = PREDICTIONS,
) -> StreamingQuery:
    """Score each micro-batch with the latest model and store the predictions with the model version.

    To hot-swap the model, save a retrained one to ``model_path``. The stream keeps running, and every
    message is stored exactly once.
    """
    model_dir = OutputDirectory(run.spark, model_path)

    @lru_cache(maxsize=1)
    def load_model(edition: Edition) -> tuple[int, ProfileModel]:
        return edition.number, ProfileModel.load_edition(edition)

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        version, model = model_dir.load(load_model)
        scored = score_messages(batch_df, model)
        transaction.append(
            table,
            scored.select(
                "*", _gender_age_column(), lit(version).alias("model_version")
            ),
        )

    return run.commit(
        "stored predictions", run.read(topic), store, process_batch, [table]
    )


def _gender_age_column() -> Column:
    return col("predicted_label").alias("gender_age")
