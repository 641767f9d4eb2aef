"""Distribute this package to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from clickloom.sources.files import FileSystemClient
from clickloom.sources.workspace import get_application_dir

_ARCHIVE_NAME = "clickloom-tasks.zip"

# Prevents concurrent jobs from each writing the archive.
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        fs = FileSystemClient(spark)
        path = fs.qualified(f"{get_application_dir(spark)}/{_ARCHIVE_NAME}")
        fs.create_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
