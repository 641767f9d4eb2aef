"""Candidate pair generation. Sets are bucketed by probe shingle, and only sets that share a bucket can match."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from clickloom.llm.common.arrays import lengths_to_offsets
from clickloom.llm.common.skew import salted_join, with_group_aggregate
from clickloom.llm.common.tasks import Columns, map_batches
from clickloom.llm.similarity.shingles import SKETCH_WORDS, JoinSettings
from clickloom.operators.joins import Lookup

# Each bucket is searched in tiles of roughly TILE_SETS x TILE_SETS pairs.
TILE_SETS = 400


def find_representative_pairs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair each set with one likely match (``other``): the set in its buckets with the lowest unique-shingle ratio.

    This connects a group of near duplicates with only one pair per member.
    """
    leader_key = struct(
        (col("alone") / col("size")).alias("oddness"), "set_id", "size", "rest"
    )
    probes = _explode_probes(sets).select("gram", "set_id", "size", "alone", "rest")
    with_leader = with_group_aggregate(
        probes, "gram", "set_id", "leader", leader_key, F.min
    )
    can_match = settings.suffices(
        least("rest", "leader.rest"), col("size") + col("leader.size")
    )
    candidates = with_leader.filter(can_match & (col("set_id") != col("leader.set_id")))
    return candidates.groupBy("set_id").agg(F.min("leader")["set_id"].alias("other"))


def find_cross_component_pairs(
    sets: DataFrame,
    components: DataFrame,
    max_candidates: int,
    settings: JoinSettings,
    pending_sets: DataFrame | None = None,
) -> DataFrame:
    """Return each set's best ``max_candidates`` candidates from other components, with a 1-based ``rank``.

    If no set reaches the limit, the result includes every cross-component match. Otherwise, any missing matches are
    in the buckets of the sets that reached it. Pass those as ``pending_sets`` to skip all other buckets next time.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _search_tiles(batch["members"], max_candidates, settings)

    with_component = sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    probes = _explode_probes(with_component).select(
        "gram", "set_id", "rest", coalesce("component", "set_id").alias("component")
    )
    if pending_sets is not None:
        buckets = Lookup(
            _explode_probes(sets.join(pending_sets, "set_id", "semi"))
            .select("gram")
            .distinct(),
            "gram",
        )
        probes = buckets.join_to(probes, spread_by=["set_id"], how="semi")
    candidates = map_batches(
        _build_tiles(probes, sets),
        search_partition,
        "set_id binary, other binary, distance long",
    ).distinct()
    rank = row_number().over(Window.partitionBy("set_id").orderBy("distance", "other"))
    return candidates.select("set_id", "other", rank.alias("rank")).filter(
        col("rank") <= max_candidates
    )


def _explode_probes(sets: DataFrame) -> DataFrame:
    """Return one row per set and probe. ``rest`` is the maximum overlap if that probe is a pair's first shared shingle."""
    probes = sets.select("*", posexplode("probes").alias("place", "gram"))
    return probes.withColumn("rest", col("size") - col("alone") - col("place"))


def _build_tiles(probes: DataFrame, sets: DataFrame) -> DataFrame:
    """Split buckets that span multiple components into tiles of bounded size.

    A bucket's largest component does not need to be compared with itself, so tile rows cover only the sets outside
    it, while tile columns cover all sets.
    """
    component_sizes = probes.groupBy("gram", "component").count().groupBy("gram")
    buckets = component_sizes.agg(
        F.sum("count").alias("sets"),
        F.max(struct("count", "component")).alias("largest"),
    )
    num_outside_largest = col("sets") - col("largest.count")
    members = salted_join(
        probes, buckets.filter(num_outside_largest > 0), ["gram"], "set_id"
    )
    members = members.join(sets.select("set_id", "size", "alone", "sketch"), "set_id")

    grid_rows = ceil(num_outside_largest / TILE_SETS)
    grid_cols = ceil(col("sets") / TILE_SETS)
    sides = when(col("component") == col("largest.component"), lit([False])).otherwise(
        lit([False, True])
    )
    is_row_side = col("searching")
    grid_index = pmod(
        F.hash("set_id"), when(is_row_side, grid_rows).otherwise(grid_cols)
    )
    replica_index = explode(
        sequence(lit(0), when(is_row_side, grid_cols).otherwise(grid_rows) - 1)
    )
    members = members.withColumn("searching", explode(sides)).withColumn(
        "across", replica_index
    )
    tile_id = when(is_row_side, grid_index * grid_cols + col("across")).otherwise(
        col("across") * grid_cols + grid_index
    )
    member = struct(
        "searching", "set_id", "component", "size", "alone", "rest", "sketch"
    )
    return (
        members.groupBy("gram", tile_id)
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _search_tiles(
    tiles: pa.ListArray, max_candidates: int, settings: JoinSettings
) -> Columns:
    """Prune pairs with size, positional and sketch filters, and keep the nearest candidates for each tile row."""
    members = tiles.flatten()
    is_row_side, sizes, unique_counts, max_overlaps = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("searching", "size", "alone", "rest")
    )
    components = members.field("component").dictionary_encode().indices.to_numpy()
    sketches = (
        members.field("sketch")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
    )

    pairs = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise(lengths_to_offsets(tiles.value_lengths().to_numpy())):
        rows = start + np.flatnonzero(is_row_side[start:end])
        columns = start + np.flatnonzero(~is_row_side[start:end])
        can_match = settings.suffices(
            np.minimum.outer(max_overlaps[rows], max_overlaps[columns]),
            sizes[rows, None] + sizes[columns],
        )
        row_indices, column_indices = np.nonzero(
            can_match & (components[rows, None] != components[columns])
        )
        left = rows[row_indices]
        right = columns[column_indices]

        # Lower bound on the symmetric difference: both sets' unique shingles, plus one per differing parity bit.
        distance = (
            unique_counts[left]
            + unique_counts[right]
            + np.bitwise_count(sketches[left] ^ sketches[right]).sum(1, np.int64)
        )
        summed_sizes = sizes[left] + sizes[right]
        candidates = np.stack([left, right, distance])[
            :, settings.suffices((summed_sizes - distance) // 2, summed_sizes)
        ]
        candidates = candidates[:, np.lexsort((candidates[2], candidates[0]))]
        pairs.append(
            candidates[
                :,
                np.arange(candidates.shape[1])
                - np.searchsorted(candidates[0], candidates[0])
                < max_candidates,
            ]
        )
    left, right, distance = np.hstack(pairs)
    return (
        members.field("set_id").take(left),
        members.field("set_id").take(right),
        distance,
    )
