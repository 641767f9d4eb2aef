"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, so three predicates on a
    parsed message parse it four times. A filter cannot be pushed below a generator it depends on.
    """
    return explode(array(expression))
