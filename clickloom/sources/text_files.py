"""Read and write directories of line-delimited text files: visit logs and JSON Lines exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickloom.functions.json_text import with_parsed_json

# Split on line feeds only; by default Spark would also split on a carriage return inside a URL.
_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(
    spark: SparkSession, path: str, separator: str | None = "\n"
) -> DataFrame:
    """Read each ``line`` under ``path`` with its source ``log_file``. If ``separator`` is None, split on CR and LF."""
    return _with_source_file(
        spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read lines as a stream, picking up new files as they arrive. See ``read_lines``."""
    return _with_source_file(
        spark.readStream.options(**_TEXT_READ_OPTIONS, **(options or {})).text(path)
    )


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write the ``line`` column as text files to a new directory and return its path."""
    lines_df.select("line").write.text(path, lineSep="\n")
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse the JSON objects under ``path`` with ``schema``. All other lines, including JSON arrays, are dropped."""
    parsed_df = with_parsed_json(read_lines(spark, path), "object", col("line"), schema)
    return parsed_df.filter(col("object").isNotNull()).select(
        *[f"object.{name}" for name in schema.names]
    )


def _with_source_file(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("value").alias("line"), col("_metadata.file_path").alias("log_file")
    )
