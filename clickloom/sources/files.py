"""Lightweight file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
import threading
import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Distributed file systems reject an existing target atomically; the local one checks and then renames, which can race.
_RENAME_LOCK = threading.Lock()


def generate_unique_name() -> str:
    """Generate a random name that is unique across writers."""
    return uuid.uuid4().hex


class FileSystemClient:
    """A client for metadata files and directory listings. Data files are only ever read and written by Spark."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint that changes when the file or directory is rewritten."""
        fs, hadoop_path = self._locate(path)
        return f"{self.qualified(path)}:{self.size(path)}:{fs.getFileStatus(hadoop_path).getModificationTime()}"

    def children(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted names in a directory that start with ``prefix``; empty if the directory is missing."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def last_child(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob, without fetching the others."""
        fs, glob_path = self._locate(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory) + f"/{pattern}"
        )
        matches = fs.globStatus(glob_path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        return self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> bool:
        """Create a small binary file atomically. Return False if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{generate_unique_name()}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        created = self.rename_new(temp_path, path)
        if not created:
            fs.delete(hadoop_path, False)
        return created

    def first_text(self, path: str, text: str) -> str:
        """Create the file if it does not exist and return its contents (first write wins)."""
        return (
            text
            if not self.exists(path) and self.create_text(path, text)
            else self.read_text(path)
        )

    def rename_new(self, source: str, target: str) -> bool:
        """Rename in one step without replacing anything. Returns false if the target already exists."""
        fs, target_path = self._locate(target)
        file_context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        with _RENAME_LOCK:
            try:
                file_context.rename(
                    self._hadoop.Path(source), target_path, no_overwrite
                )
            except Py4JJavaError:
                if fs.exists(target_path):
                    return False
                raise
        return True

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


class DirectoryAllocator(FileSystemClient):
    """A client that allocates unique directory paths and restricts deletion to the directories it allocated."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        """Allocate a unique directory path under ``parent`` without creating the directory."""
        directory = f"{parent}/{prefix}{generate_unique_name()}"
        self._made.add(directory)
        return directory

    def discard(self, directory: str) -> bool:
        """Delete a directory allocated by ``new``, or a direct child of one. Skip any other path and return False."""
        parent, _, name = directory.rpartition("/")
        if directory not in self._made and not (
            parent in self._made and name in self.children(parent)
        ):
            return False
        fs, hadoop_path = self._locate(directory)
        return fs.delete(hadoop_path, True)
