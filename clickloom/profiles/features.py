"""Feature engineering for the classifier: label indexing, the domain vocabulary and bag-of-domains vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import utc_day
from clickloom.functions.evaluation import with_pushdown_barrier
from clickloom.functions.urls import extract_non_null_domains
from clickloom.operators.histories import filter_labelled
from clickloom.operators.joins import Lookup
from clickloom.schemas import MESSAGE_POSITION
from clickloom.sources.workspace import ScratchSpace, checkpoint_df

VOCABULARY_SIZE = 262_144

# ``monotonically_increasing_id`` stores the row number within each partition in this many low bits.
_ROW_BITS = 33


def with_domains(histories: DataFrame) -> DataFrame:
    """Add a ``domains`` column with the non-null domains extracted from ``visits``."""
    return histories.withColumn(
        "domains", with_pushdown_barrier(extract_non_null_domains(col("visits")))
    )


def to_training_examples(histories: DataFrame) -> DataFrame:
    """Return ``gender_age`` and ``domains`` for each labelled history."""
    return with_domains(filter_labelled(histories)).select("gender_age", "domains")


def rank_labels(histories: DataFrame) -> DataFrame:
    """Index labels from 0 by descending frequency, with each label's row count and share of rows."""
    window = Window.orderBy(desc("row_count"), "gender_age")
    total_rows = F.sum("row_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    label_counts = (
        filter_labelled(histories)
        .groupBy("gender_age")
        .agg(count("*").alias("row_count"))
    )
    return label_counts.select(
        "gender_age",
        (row_number().over(window) - 1).alias("label_index"),
        "row_count",
        (col("row_count") / total_rows).alias("row_share"),
    )


def build_vocabulary(examples: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``size`` most visited domains, indexed from 0, with their visit and history counts.

    Ties are broken in code point order, so the indices are deterministic.
    """
    # Explode each history's domains followed by its distinct domains to compute both counts without a row ID.
    exploded = posexplode(concat("domains", array_distinct("domains"))).alias(
        "position", "domain"
    )
    is_visit = col("position") < col("visits")
    domain_counts = (
        examples.select("domains", F.size("domains").alias("visits"))
        .select("visits", exploded)
        .groupBy("domain")
        .agg(
            count_if(is_visit).alias("visit_count"),
            count_if(~is_visit).alias("history_count"),
        )
    )
    sort_order = (desc("visit_count"), asc("domain"))
    term_index = row_number().over(Window.orderBy(*sort_order)) - 1
    with ScratchSpace() as scratch:
        top_domains = get_most_visited_domains(
            scratch.table(domain_counts, "domains"), size, scratch
        )
        return checkpoint_df(
            top_domains.select(
                "domain", term_index.alias("term_index"), "visit_count", "history_count"
            )
        )


def get_most_visited_domains(
    domain_counts: DataFrame, size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the exact top ``size`` domains by ``visit_count``, then name, without a single-partition sort.

    The histogram of counts is small: ``n`` visits produce fewer than ``sqrt(2 n)`` distinct counts. The domains tied
    at the cutoff are usually the whole long tail, so they are range-partitioned by name and the partition sizes
    determine where to truncate.
    """
    visit_count = col("visit_count")
    histogram = (
        domain_counts.groupBy(visit_count)
        .count()
        .toArrow()
        .sort_by([("visit_count", "descending")])
    )
    cutoff_count, remaining = _find_cutoff_group(
        zip(*histogram.to_pydict().values()), size
    )
    if cutoff_count is None:
        return domain_counts
    sorted_ties = domain_counts.filter(visit_count == cutoff_count).orderBy("domain")
    ties = scratch.table(
        sorted_ties.withColumn("place", monotonically_increasing_id()), "ties"
    )
    cutoff_partition, remaining = _find_cutoff_group(
        sorted(ties.groupBy(shiftright("place", _ROW_BITS)).count().collect()),
        remaining,
    )
    selected_ties = ties.filter(
        col("place") < (cutoff_partition << _ROW_BITS) + remaining
    ).drop("place")
    return domain_counts.filter(visit_count > cutoff_count).unionByName(selected_ties)


def build_count_vectors(histories: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert decoded messages to sparse count vectors, with one row per message and in-vocabulary ``term_index``."""
    term_counts = _with_term_index(
        _count_domains(with_domains(histories), MESSAGE_POSITION.names),
        vocabulary,
        "inner",
    )
    return term_counts.select(*MESSAGE_POSITION.names, "term_index", "visit_count")


def compute_daily_coverage(histories: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute vocabulary coverage of the visits in decoded messages, per arrival day.

    In-vocabulary visits are grouped by message and the rest by domain, so one shuffle yields both distinct counts.
    """
    visits = with_domains(histories).select(
        utc_day(unix_seconds("arrived_at")).alias("arrival_day"),
        *MESSAGE_POSITION.names,
        posexplode_outer("domains").alias("position", "domain"),
    )
    is_known = col("term_index").isNotNull()
    grouped_visits = (
        _with_term_index(visits, vocabulary, "left")
        .groupBy(
            "arrival_day",
            *[when(is_known, col(name)).alias(name) for name in MESSAGE_POSITION.names],
            when(~is_known, col("domain")).alias("unseen"),
        )
        .agg(
            count("domain").alias("visits"),
            count_if(coalesce("position", lit(0)) == 0).alias("messages"),
        )
    )
    daily_counts = grouped_visits.groupBy("arrival_day").agg(
        F.sum("messages").alias("messages"),
        F.sum("visits").alias("domain_visits"),
        F.sum(when(col("unseen").isNull(), col("visits")).otherwise(0)).alias(
            "known_visits"
        ),
        count("unseen").alias("unseen_domains"),
        (F.sum("messages") - count("msg_offset")).alias("blind_messages"),
    )
    return daily_counts.withColumn(
        "coverage", try_divide("known_visits", "domain_visits")
    )


def _count_domains(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per history and ``domain`` with its ``visit_count``.

    Run-length encodes the sorted domain array to avoid a shuffle.
    """
    domains = col("domains")
    run_ends = col("ends")

    def mark_run_end(domain: Column, position: Column) -> Column:
        return when(~domain.eqNullSafe(get(domains, position + 1)), position)

    def encode_run(end: Column, run_index: Column) -> Column:
        run_length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            get(domains, end).alias("domain"),
            run_length.cast("long").alias("visit_count"),
        )

    return (
        df.withColumn("domains", with_pushdown_barrier(sort_array(domains)))
        .withColumn(
            "ends",
            with_pushdown_barrier(array_compact(transform(domains, mark_run_end))),
        )
        .select(*keys, inline(transform(run_ends, encode_run)))
    )


def _find_cutoff_group(
    group_sizes: Iterable[tuple[int, int]], capacity: int
) -> tuple[int | None, int]:
    """Return the first group that takes the total size over ``capacity`` (or ``None``) and the remaining capacity."""
    for group, size in group_sizes:
        if size > capacity:
            return group, capacity
        capacity -= size
    return None, capacity


def _with_term_index(df: DataFrame, vocabulary: DataFrame, how: str) -> DataFrame:
    term_lookup = Lookup(vocabulary.select("domain", "term_index"), "domain")
    return term_lookup.join_to(df, spread_by=MESSAGE_POSITION.names, how=how)
