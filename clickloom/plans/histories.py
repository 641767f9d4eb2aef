"""Reports on browsing histories and visited domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    explode,
)
from pyspark.sql.types import ArrayType

from clickloom.functions.urls import url_domain, extract_visit_domains
from clickloom.operators import histories
from clickloom.operators.messages import decode_histories
from clickloom.plans.work_area import JobContext
from clickloom.profiles import features
from clickloom.schemas import MESSAGE_POSITION, STRING, VISIT_RECORD, build_struct
from clickloom.sources.dataset import Dataset
from clickloom.streaming.ingest import ingest_histories


def url_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL in the training set with its domain and visit count.

    Shows how unusual URLs are parsed for the classifier. The domain is null unless the scheme is http or https.
    """
    urls = (
        Dataset(spark, data_dir)
        .table("labelled_visits")
        .select(explode("visits.url").alias("url"))
        .dropna()
    )
    return urls.groupBy("url").agg(
        url_domain(col("url")).alias("domain"), count("*").alias("visit_count")
    )


def visit_domain_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history's domains as an array in visit order, with null for visits without a domain."""
    domains = extract_visit_domains(col("visits")).alias("domains")
    return (
        Dataset(spark, data_dir)
        .table("labelled_visits", spread=True)
        .select("uid", "gender_age", domains)
    )


def visits_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode histories into one row per visit, with its position and its timestamp in milliseconds and seconds.

    Also writes the visits as JSON Lines, the input format of the load and publish jobs.
    """
    ctx = JobContext(spark, data_dir)
    visits = histories.explode_visits(ctx.table("labelled_visits", spread=True))
    ctx.output.replace_json_lines(visits.select(*VISIT_RECORD.names))
    return visits


def gender_age_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel in the training schema and return each history's user ID, label and visit count.

    Gender and age are merged into a label such as ``F:18-24``. Partial labels cannot be used for training, so the
    label is null if either part is missing.
    """
    ctx = JobContext(spark, data_dir)
    merged = ctx.output.replace_table(histories.merge_labels(ctx.table("panel_visits")))
    return merged.select("uid", "gender_age", array_size("visits").alias("visit_count"))


def visit_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history topic into a table and count the stored visits and domains per message.

    Malformed messages are stored without a user ID or visits. A visit whose timestamp has the wrong type keeps its URL.
    """
    ctx = JobContext(spark, data_dir)
    table_path = f"{ctx.scratch}/domains"
    ingest_histories(ctx.topic("visit_topic"), table_path, ctx.run).awaitTermination()
    ingested = spark.read.schema(
        build_struct(MESSAGE_POSITION, uid=STRING, domains=ArrayType(STRING))
    ).parquet(table_path)
    counts = ingested.select(
        *MESSAGE_POSITION.names,
        "uid",
        array_size("domains").alias("visit_count"),
        array_size(array_compact("domains")).alias("domain_visits"),
        array_size(array_distinct(array_compact("domains"))).alias("distinct_domains"),
    )
    return counts.fillna(0)


def domain_audience_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's visits, users and visit share by gender and age class."""
    return histories.compute_domain_audience(
        Dataset(spark, data_dir).table("labelled_visits", spread=True)
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's share of rows and its zero-based classifier index, assigned by descending frequency."""
    return features.rank_labels(Dataset(spark, data_dir).table("labelled_visits"))


def domain_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary of the most visited domains in the labelled histories and save it for scoring.

    The vocabulary holds up to 262,144 domains, which are the classifier's features.
    """
    ctx = JobContext(spark, data_dir)
    return ctx.output.replace_table(_vocabulary(ctx))


def domain_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode history topic messages as sparse domain count vectors using the training vocabulary.

    Returns one row per message and known domain. Out-of-vocabulary domains are ignored, so a message may have no rows.
    """
    dataset = Dataset(spark, data_dir)
    return features.build_count_vectors(
        decode_histories(dataset.table("visit_topic", spread=True)),
        _vocabulary(dataset),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vocabulary coverage of the scoring traffic. Declining coverage indicates a need to retrain.

    ``blind_messages`` counts messages with no in-vocabulary domains, which all receive the same predicted label.
    """
    dataset = Dataset(spark, data_dir)
    return features.compute_daily_coverage(
        decode_histories(dataset.table("visit_topic", spread=True)),
        _vocabulary(dataset),
    )


def _vocabulary(data: Dataset) -> DataFrame:
    return features.build_vocabulary(
        features.to_training_examples(data.table("labelled_visits", spread=True))
    )
