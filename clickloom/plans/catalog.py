"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import (
    histories,
    profiles,
    records,
    rollup,
    shop,
    topics,
    totals,
    visits,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (shop, topics, rollup, totals, visits, records, histories, profiles)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
