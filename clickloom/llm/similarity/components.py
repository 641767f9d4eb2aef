"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from clickloom.llm.common.skew import with_group_aggregate
from clickloom.sources.workspace import ScratchSpace


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    The smallest node itself is omitted from the result. The number of iterations is logarithmic in the component
    size, and no node's neighbours are collected into a single task.
    """
    ordered_edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = ordered_edges.filter("high != low")
    while True:
        edges = scratch.table(_small_star(_large_star(edges)), "edges")
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )
    with_min = with_group_aggregate(
        symmetric_edges, "node", "neighbour", "least", least("node", "neighbour"), F.min
    )
    return with_min.filter("neighbour > node").select(
        col("neighbour").alias("high"), col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_aggregate(edges, "high", "low", "least", col("low"), F.min)
    new_edges = with_min.select(
        explode(array("high", "low")).alias("high"), col("least").alias("low")
    )
    return new_edges.filter("high != low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("degree > 1 AND is_high = 1").count() == 0
