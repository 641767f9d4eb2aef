"""Versioned outputs that each job run fully replaces: exports, rebuilt tables and models."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.json_text import to_json_object
from clickloom.sources.commit_log import CommitLog
from clickloom.sources.files import FileSystemClient, generate_unique_name
from clickloom.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "edition-"


class Edition(NamedTuple):
    """A committed version of an output: its version number, starting at 1, and the directory that holds it."""

    number: int
    path: str


class OutputDirectory:
    """A plain directory at ``root``, readable by any tool, whose contents are fully replaced on each run.

    Spark's overwrite mode deletes the previous output before writing, so a failed run would leave nothing to read.
    Instead, each run stages a new version in the sibling directory ``<root>.editions`` and swaps it in only once it is
    complete. The previous version is archived there. Concurrent writes to the same output are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._editions = f"{self.root}.editions"
        self._files, self._log = FileSystemClient(spark), CommitLog(
            spark, self._editions
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.latest()[0] > 0

    def current(self) -> Edition:
        """Return the latest committed version. It is at ``root`` unless its run stopped before moving it there."""
        version_number, entry = self._log.latest()
        if not version_number:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        staging_path = f"{self._editions}/{entry['edition']}"
        return Edition(
            version_number,
            staging_path if self._files.exists(staging_path) else self.root,
        )

    def load[T](self, read_fn: Callable[[Edition], T]) -> T:
        """Load the current version with ``read_fn``, retrying if the version is replaced during the read."""
        while True:
            version = self.current()
            try:
                result = read_fn(version)
            except Exception:
                if self.current() == version:
                    raise
            else:
                if self.current() == version:
                    return result

    def replace(self, write_fn: Callable[[str], None]) -> Edition:
        """Stage a new version with ``write_fn``, then publish it. Fail if ``root`` contains unmanaged data."""
        if not self.exists() and self._files.children(self.root):
            raise FileExistsError(
                f"{self.root} holds something else than an earlier edition of this output"
            )
        staging_name = _VERSION_PREFIX + generate_unique_name()
        write_fn(f"{self._editions}/{staging_name}")
        version_number = self._log.latest()[0] + 1
        committed = self._log.add(version_number, {"edition": staging_name})
        if committed and self._files.exists(self.root):
            self._files.rename_new(
                self.root, f"{self._editions}/{_VERSION_PREFIX}before-{version_number}"
            )
        if not (
            committed
            and self._files.rename_new(f"{self._editions}/{staging_name}", self.root)
        ):
            raise RuntimeError(f"another run is writing to {self.root}")
        logger.info("Edition %d is now at %s", version_number, self.root)
        return Edition(version_number, self.root)

    def replace_table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace the output with a Parquet table and return that table."""
        version = self.replace(lambda path: write_parquet(df, path, *partition_by))
        return self.spark.read.schema(df.schema).parquet(version.path)

    def replace_json_lines(self, df: DataFrame) -> DataFrame:
        """Replace the output with JSON Lines files and read them back using the schema of ``df``."""
        version = self.replace(df.select(to_json_object(*df.columns)).write.text)
        return self.spark.read.schema(df.schema).json(version.path, mode="FAILFAST")

    def unreferenced(self) -> list[str]:
        """List the directories of superseded and incomplete versions."""
        version_paths = [
            f"{self._editions}/{name}"
            for name in self._files.children(self._editions, _VERSION_PREFIX)
        ]
        current_path = self.current().path if self.exists() else None
        return [path for path in version_paths if path != current_path]
