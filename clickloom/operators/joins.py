"""Broadcast and salted joins between a large fact table and a lookup table that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickloom.sources.workspace import checkpoint_df

BROADCAST_BYTES = 64 * 2**20

# Target fact rows per salt bucket. A key with more rows is a hot key and is split across multiple buckets.
FACTS_PER_SALT = 100_000

# Only the N hottest keys are salted. Each remaining key accounts for less than 1/N of the fact rows.
_MAX_HOT_KEYS = 100_000

_BYTES_PER_VALUE = 16


class Lookup:
    """A lookup table with one or a few rows per ``key``, checkpointed and sized up front to choose a join strategy."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self.key = key
        self.rows = checkpoint_df(df)
        self.size = (
            self.rows.agg(F.sum(_estimate_size_bytes(struct("*"), df.schema))).first()[
                0
            ]
            or 0
        )

    def join_to(
        self,
        facts: DataFrame,
        spread_by: Sequence[str],
        how: Literal["inner", "left", "semi", "anti"] = "inner",
    ) -> DataFrame:
        """Join the lookup's columns to ``facts``.

        A lookup of at most ``BROADCAST_BYTES`` is broadcast to avoid shuffling the facts. A larger one uses a salted
        join: fact rows are counted per key, hot keys are salted by a hash of the ``spread_by`` columns, and only the
        lookup rows for those keys are replicated.
        """
        if self.size <= BROADCAST_BYTES:
            return facts.join(broadcast(self.rows), self.key, how)
        salt_col = "_" * max(map(len, facts.columns + self.rows.columns)) + "salt"
        salt_counts = facts.groupBy(self.key).agg(
            ceil(count("*") / FACTS_PER_SALT).alias(salt_col)
        )
        hot_keys = broadcast(
            checkpoint_df(
                salt_counts.filter(col(salt_col) > 1)
                .orderBy(desc(salt_col))
                .limit(_MAX_HOT_KEYS)
            )
        )
        num_salts = coalesce(salt_col, lit(1))
        replicated_lookup = self.rows.join(hot_keys, self.key, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        salted_facts = facts.join(hot_keys, self.key, "left").withColumn(
            salt_col, pmod(F.hash(*spread_by), num_salts)
        )
        return salted_facts.join(replicated_lookup, [self.key, salt_col], how).drop(
            salt_col
        )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate an upper bound on a value's in-memory size within a row."""
    base_size = lit(_BYTES_PER_VALUE).cast("long")
    match kind:
        case StringType() | BinaryType():
            return base_size + coalesce(octet_length(value), lit(0))
        case ArrayType():
            total_size = aggregate(
                value,
                base_size,
                lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
            )
            return coalesce(total_size, base_size)
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                lit(0),
            )
    return base_size
