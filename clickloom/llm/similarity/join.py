"""Groups of similar documents by a vertically partitioned Jaccard join (Rong et al., "FS-Join", 2017).

The global order of shingles is cut into fragments, and each set into one segment per fragment. The overlap of two
sets is counted separately in every fragment and summed per pair, so no task needs two whole documents.

A group of n near copies has n * n links, but n - 1 of them already make it a group. So a likely partner of each set
is checked first, and after that only pairs that would join two groups, until none is left. No link is given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.common.skew import salted_join, with_group_aggregate
from clickloom.llm.common.tasks import eager_shuffle_cleanup, make_unique_column_name
from clickloom.llm.similarity.candidates import (
    find_representative_pairs,
    find_cross_component_pairs,
)
from clickloom.llm.similarity.components import connected_components
from clickloom.llm.similarity.shingles import (
    JoinSettings,
    assign_set_ids,
    find_candidate_sets,
)
from clickloom.operators.joins import Lookup
from clickloom.sources.workspace import ScratchSpace, checkpoint_df

# Initial limit on cross-component candidates per set, and its growth factor per round while candidates remain.
_FIRST_ALLOWANCE = _ALLOWANCE_GROWTH = 8


def group_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of distinct
    shingles; a text shorter than the shingle width is a single shingle. Null or blank text has an empty set and forms
    a singleton component. Each row is treated as a separate document, even if its id is duplicated. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null.
    """
    with ScratchSpace() as scratch, eager_shuffle_cleanup(docs.sparkSession):
        groups = _assign_groups(docs, settings, scratch)
        return checkpoint_df(
            groups.select(
                "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise, null or blank documents match nothing and are kept.
    """
    with ScratchSpace() as scratch, eager_shuffle_cleanup(docs.sparkSession):
        key_col = make_unique_column_name(docs, "key")
        keep_col = make_unique_column_name(docs, "stays")
        by_key = _assign_groups(docs, settings, scratch).groupBy(
            struct("doc_id", "text_hash").alias(key_col)
        )
        key_stats = by_key.agg(
            bool_or(col("own") == col("first")).alias(keep_col),
            count("*").alias("rows"),
        )
        duplicate_keys = Lookup(
            key_stats.filter(~col(keep_col) | (col("rows") > 1)).drop("rows"), key_col
        )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    keys_to_dedupe = Lookup(duplicate_keys.rows.filter(col(keep_col)), key_col)
    unique_docs = duplicate_keys.join_to(
        keyed_docs, spread_by=["text"], how="anti"
    ).drop(key_col)
    if not keys_to_dedupe.size:
        return unique_docs
    return unique_docs.union(
        keys_to_dedupe.join_to(keyed_docs, spread_by=["text"], how="semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def summed_overlaps(
    pairs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute the exact intersection size (``overlap``) and ``summed_sizes`` for each (``set_id``, ``other``) pair."""

    def explode_segments(id_col: str) -> DataFrame:
        paired_ids = Lookup(
            pairs.select(col(id_col).alias("set_id")).distinct(), "set_id"
        )
        paired_sets = paired_ids.join_to(sets, spread_by=["set_id"], how="semi")
        return paired_sets.select(
            "set_id", "size", posexplode("segments").alias("fragment", "grams")
        )

    other_segments = explode_segments("other").toDF(
        "other", "other_size", "fragment", "other_grams"
    )
    pair_fragments = pairs.select(
        "set_id",
        "other",
        explode(lit(list(range(settings.fragments)))).alias("fragment"),
    )
    with_other_segments = salted_join(
        pair_fragments, other_segments, ["other", "fragment"], "set_id"
    )
    segment_pairs = with_other_segments.join(
        explode_segments("set_id"), ["set_id", "fragment"]
    )
    fragment_overlap = size(array_intersect("grams", "other_grams"))
    by_pair = segment_pairs.groupBy(
        "set_id", "other", (col("size") + col("other_size")).alias("summed_sizes")
    )
    return by_pair.agg(F.sum(fragment_overlap).alias("overlap"))


def _assign_groups(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return each row with its sort key (``own``) and the minimum sort key in its group (``first``)."""
    doc_sets = scratch.table(assign_set_ids(docs, settings.width), "rows")
    num_postings = doc_sets.agg(F.sum("n_shingles")).first()[0] or 0
    candidate_sets = scratch.table(
        find_candidate_sets(docs, num_postings, settings, scratch), "sets"
    )
    components = _find_components(candidate_sets, settings, scratch)

    doc_sets = doc_sets.withColumn(
        "own", struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    sets = doc_sets.groupBy("set_id").agg(F.min("own").alias("own"))
    sets = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    sets = sets.withColumn("component", coalesce("component", "set_id"))
    canonical_keys = with_group_aggregate(
        sets, "component", "set_id", "first", col("own"), F.min
    ).select("set_id", "first")
    canonical_expr = when(col("n_shingles") > 0, col("first")).otherwise(col("own"))
    return salted_join(doc_sets, canonical_keys, ["set_id"], "doc_id").withColumn(
        "first", canonical_expr
    )


def _find_components(
    sets: DataFrame, settings: JoinSettings, scratch: ScratchSpace
) -> DataFrame:
    def verify_pairs(pairs: DataFrame) -> DataFrame:
        matches = summed_overlaps(pairs, sets, settings).filter(
            settings.suffices(col("overlap"), col("summed_sizes"))
        )
        return scratch.table(matches.select("set_id", "other"), "links")

    components = connected_components(
        verify_pairs(scratch.table(find_representative_pairs(sets, settings), "pairs")),
        scratch,
    )
    max_candidates = _FIRST_ALLOWANCE
    pending_sets = None
    while True:
        pairs = scratch.table(
            find_cross_component_pairs(
                sets, components, max_candidates, settings, pending_sets
            ),
            "pairs",
        )
        max_rank = pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank and not (matches := verify_pairs(pairs)).isEmpty():
            components = connected_components(components.union(matches), scratch)
        if max_rank < max_candidates:
            return components
        max_candidates, pending_sets = max_candidates * _ALLOWANCE_GROWTH, pairs.filter(
            col("rank") == max_candidates
        )
