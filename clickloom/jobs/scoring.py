"""Batch scoring of all users in the versioned visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size

from clickloom.functions.urls import url_domain
from clickloom.operators.versions import MAX_VERSIONS, get_visible_cells
from clickloom.profiles.model import ProfileModel
from clickloom.sources.outputs import OutputDirectory


def score_store(
    cells: DataFrame,
    model_path: str,
    output: OutputDirectory,
    max_versions: int = MAX_VERSIONS,
) -> DataFrame:
    """Overwrite ``output`` with each user's predicted class and return the predictions.

    The version limit is applied and domains are extracted before the shuffle to keep every group small.
    """
    model = ProfileModel.load(cells.sparkSession, model_path)
    user_domains = (
        get_visible_cells(cells, max_versions)
        .select("uid", url_domain(col("url")).alias("domain"))
        .groupBy("uid")
        .agg(count("*").alias("visit_count"), collect_list("domain").alias("domains"))
    )
    predictions = model.score(user_domains).select(
        "uid",
        "visit_count",
        size("domains").cast("long").alias("domain_visits"),
        col("predicted_label").alias("gender_age"),
        "probability",
    )
    return output.replace_table(predictions)
