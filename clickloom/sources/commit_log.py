"""A commit log of versioned JSON files that tracks which data in a directory is current."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from clickloom.sources.files import FileSystemClient

COMMITS_DIR = "commits"


class CommitLog:
    """A log of immutable, atomically written entries, versioned from 1. Each holds the full state, not a delta."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = f"{root}/{COMMITS_DIR}"
        self._files = FileSystemClient(spark)
        self._seen = 0

    @staticmethod
    def file_name(version: int) -> str:
        """Return an entry's file name, zero-padded so that names sort in version order."""
        return f"{version:012d}.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or ``(0, {})`` if the log is empty.

        The directory is listed once; later commits are found by probing for the next version number.
        """
        version = self._seen or self._newest_listed()
        while self._files.exists(self._path(version + 1)):
            version += 1
        self._seen = version
        return version, self.entry(version)

    def entry(self, version: int) -> dict[str, Any]:
        """Return the entry for a version, or an empty dict for version 0."""
        return json.loads(self._files.read_text(self._path(version))) if version else {}

    def add(self, version: int, entry: dict[str, Any]) -> bool:
        """Write the entry for ``version``. Return False if another writer has already committed that version."""
        return self._files.create_text(self._path(version), json.dumps(entry))

    def _newest_listed(self) -> int:
        latest_file = self._files.last_child(self.folder, "*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def _path(self, version: int) -> str:
        return f"{self.folder}/{self.file_name(version)}"
