"""Model evaluation metrics and feature importance."""

from __future__ import annotations

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickloom.profiles.model import ProfileModel
from clickloom.schemas import DOUBLE, INT, LONG, STRING, build_struct
from clickloom.sources.literals import create_literal_df


def build_class_report(model: ProfileModel, examples: DataFrame) -> DataFrame:
    """Count training rows, panel rows, predictions and correct predictions per class."""
    actual = col("gender_age")
    predicted = col("predicted_label")
    row_count = col("count")
    prediction_counts = (
        model.score(examples).groupBy(actual, predicted, "from_panel").count()
    )
    label = col("label")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    class_counts = (
        prediction_counts.withColumn(
            "label", explode(array_distinct(array(actual, predicted)))
        )
        .groupBy(label)
        .agg(
            count_where(actual == label).alias("train_rows"),
            count_where((actual == label) & col("from_panel")).alias("panel_rows"),
            count_where(predicted == label).alias("predicted_rows"),
            count_where(actual == predicted).alias("correct_rows"),
        )
    )
    return class_counts.withColumns(
        {
            "label_index": (array_position(lit(model.labels), label) - 1).cast("int"),
            "vocabulary_size": lit(len(model.vocabulary)),
        }
    ).withColumnRenamed("label", "gender_age")


def build_accuracy_report(model: ProfileModel, examples: DataFrame) -> DataFrame:
    """Return one row with model accuracy and the ``baseline`` of always predicting the majority training class."""
    row_count = count("*")
    correct_count = count_if(col("gender_age") == col("predicted_label"))
    return model.score(examples).agg(
        row_count.alias("test_rows"),
        correct_count.alias("correct_rows"),
        try_divide(correct_count, row_count).alias("accuracy"),
        try_divide(count_if(col("gender_age") == model.labels[0]), row_count).alias(
            "baseline"
        ),
    )


def compute_label_distribution(
    predictions: DataFrame, key: str, labels: list[str]
) -> DataFrame:
    """Compute ``rows``, the key's ``total`` and the ``share`` per key and label, including labels never predicted.

    All labels are counted in a single aggregation, so this also works on a streaming DataFrame.
    """
    counts = [
        struct(
            lit(label).alias("predicted_label"),
            count_if(col("predicted_label") == label).alias("rows"),
        )
        for label in labels
    ]
    totals = predictions.groupBy(key).agg(
        array(*counts).alias("counts"), count("*").alias("total")
    )
    return totals.select(key, inline("counts"), "total").withColumn(
        "share", col("rows") / col("total")
    )


def confusion_matrix(model: ProfileModel, examples: DataFrame) -> DataFrame:
    """Compute the distribution of predictions over all model labels for each actual label."""
    matrix = compute_label_distribution(
        model.score(examples), "gender_age", model.labels
    )
    return matrix.toDF(
        "actual_label", "predicted_label", "row_count", "actual_rows", "row_share"
    )


def get_top_domains_by_weight(
    model: ProfileModel, examples: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` domains per class by standardised coefficient, with their visit counts.

    Spark reports coefficients per visit. Multiplying by the feature's standard deviation over the training
    ``examples`` makes them comparable between popular and rare domains.
    """
    domains = np.array(model.vocabulary, dtype=object)
    features = model.vectorizer.transform(examples)
    summary = features.select(
        Summarizer.metrics("std", "sum").summary(col("features"))
    ).first()[0]
    weights = model.regression.coefficientMatrix.toArray() * summary["std"].toArray()
    visits = summary["sum"].toArray()
    name_order = np.argsort(domains)
    ranking = [
        (label, rank, domains[idx], float(label_weights[idx]), round(visits[idx]))
        for label, label_weights in zip(model.labels, weights)
        for rank, idx in enumerate(
            name_order[np.argsort(-label_weights[name_order], kind="stable")[:top_n]],
            start=1,
        )
    ]
    schema = build_struct(
        gender_age=STRING,
        weight_rank=INT,
        domain=STRING,
        weight=DOUBLE,
        visit_count=LONG,
    )
    return create_literal_df(examples.sparkSession, schema, ranking)
