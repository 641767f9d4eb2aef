"""Temporary views that stay up to date as their underlying tables change."""

from __future__ import annotations

import threading
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Registered store views: session -> view name -> (store root, function that loads the view's DataFrame).
_STORE_VIEWS: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, Callable[[], DataFrame]]]
] = WeakKeyDictionary()
_LOCK = threading.Lock()


def create_parquet_view(
    spark: SparkSession, name: str, query: str, **paths: str
) -> None:
    """Register ``query`` as a temporary view, replacing each ``{placeholder}`` with a plain Parquet table.

    The view is defined in SQL, so it lists the tables' files again on every read.
    """
    tables = {
        placeholder: f"parquet.{_quote_identifier(path)}"
        for placeholder, path in paths.items()
    }
    with _LOCK:
        _STORE_VIEWS.get(spark, {}).pop(name, None)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {query.format(**tables)}"
        )


def create_store_view(
    spark: SparkSession, name: str, root: str, load_df: Callable[[], DataFrame]
) -> None:
    """Register ``load_df()`` as a view over the store at ``root``, refreshed after each commit by this process.

    The view only lists the directories of a single commit. Recreate it to see commits from other processes.
    """
    with _LOCK:
        _STORE_VIEWS.setdefault(spark, {})[name] = root, load_df
        load_df().createOrReplaceTempView(name)


def refresh_views(root: str) -> None:
    """Refresh all views over the store at ``root`` to its latest commit."""
    with _LOCK:
        for views in _STORE_VIEWS.values():
            for name, (store_root, load_df) in views.items():
                if store_root == root:
                    load_df().createOrReplaceTempView(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
