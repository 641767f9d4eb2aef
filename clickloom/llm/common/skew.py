"""Joins and aggregations for skewed data, where one hot key may account for a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from clickloom.llm.common.tasks import make_unique_column_name
from clickloom.operators.joins import Lookup


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop ``excluded_ids`` with a null-safe anti join on ``doc_id``. Text is shuffled only for very large ID sets."""
    join_key = make_unique_column_name(docs, "key")
    id_lookup = Lookup(
        excluded_ids.select(struct("doc_id").alias(join_key)).distinct(), join_key
    )
    return id_lookup.join_to(
        docs.withColumn(join_key, struct("doc_id")), spread_by=["text"], how="anti"
    ).drop(join_key)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join on ``join_keys``, salting the fact rows with a hash of ``salt_by``.

    Each lookup row is replicated only for the salts present for its key, so at most once per matching fact row.
    """
    salted_df = fact_df.withColumn("salt", _salt(fact_df, salt_by))
    return salted_df.join(
        salted_df.select(*join_keys, "salt")
        .distinct()
        .join(lookup_df, list(join_keys)),
        [*join_keys, "salt"],
    ).drop("salt")


def with_group_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add the per-key min, max or sum of ``value``, salted because a plain window would send a hot key to one task."""
    salted_df = df.withColumn("salt", _salt(df, salt_by))
    partial_aggs = salted_df.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    final_aggs = partial_aggs.withColumn(
        output_col, agg_func(col(output_col)).over(Window.partitionBy(key))
    )
    return salted_df.join(final_aggs, [key, "salt"]).drop("salt")


def _salt(df: DataFrame, salt_by: str) -> Column:
    return pmod(
        xxhash64(salt_by),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
