"""Run NumPy code on size-bounded chunks of text inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import lru_cache
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.common.arrays import get_chunk_offsets
from clickloom.session import configured
from clickloom.sources.files import generate_unique_name
from clickloom.workers import distribute_package

# Target size of a text chunk, chosen so that the arrays derived from it fit in the CPU cache.
# A longer text is never split; it just produces a larger chunk.
CHUNK_BYTES = 2**17

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

type Columns = Sequence[Any]


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield each output batch as one array per column."""
    prepare_workers(df.sparkSession)
    arrow_schema = arrow_layout(schema)
    step = generate_unique_name()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory_on_step_change(step)
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(transform, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them with ``func``.

    ``func`` receives a chunk of the first input as a list of strings totalling about ``size`` bytes, and the same rows
    of any other inputs as Arrow arrays. It must return one array per output column, with one value per row.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = arrow_layout(schema)
    step = generate_unique_name()

    def compute_columns(values: pa.Array) -> pa.Array:
        _release_memory_on_step_change(step)
        batch = pa.RecordBatch.from_struct_array(values)
        chunks = (
            chunk.columns
            for chunk in iter_text_chunks([batch], batch.schema.names[0], size)
        )
        chunk_results = (
            func(texts.to_pylist(), *other_cols) for texts, *other_cols in chunks
        )
        return pa.concat_arrays(
            [
                to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in chunk_results
            ]
        )

    # Marked non-deterministic only so that a downstream filter on a result does not evaluate the UDF twice.
    result_struct = arrow_udf(compute_columns, schema).asNondeterministic()(
        struct(*input_cols)
    )
    temp_col = make_unique_column_name(df, "results")
    return (
        df.withColumn(temp_col, result_struct)
        .withColumns({field: col(temp_col)[field] for field in arrow_schema.names})
        .drop(temp_col)
    )


def filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on the columns that ``annotate`` derives from ``text``, returning matching rows unchanged."""
    return (
        annotate(docs.select("text", struct("*").alias("original")))
        .where(condition)
        .select("original.*")
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes in ``column``."""
    for batch in batches:
        for start, end in pairwise(
            get_chunk_offsets(pc.binary_length(batch[column]).to_numpy() + 1, size)
        ):
            yield batch.slice(start, end - start)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def arrow_layout(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are cleaned up after each action instead of at garbage collection."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors once, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    distribute_package(spark)


@lru_cache(maxsize=1)
def _release_memory_on_step_change(step: str) -> None:
    """Release unused memory to the OS when a Python worker starts a different step.

    Spark reuses workers, so caches and freed arrays from earlier steps would otherwise add to each step's footprint.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
