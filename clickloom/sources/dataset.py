"""A dataset: a directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.sources.parquet import read_parquet, stream_parquet
from clickloom.sources.stored_topics import ParquetTopic

TABLE_SCHEMAS = {
    "raw_events": schemas.RAW_EVENT,
    "hourly_archive": schemas.HOURLY_KPIS,
    "hourly_ledger": schemas.HOURLY_KPIS,
    "stats_requests": schemas.STATS_REQUEST,
    "visit_log": schemas.LOG_LINE,
    "visit_store": schemas.VISIT_CELL,
    "visit_records": schemas.LINE,
    "labelled_visits": schemas.LABELLED_HISTORY,
    "panel_visits": schemas.PANEL_HISTORY,
    "shop_topic": schemas.MESSAGE,
    "purchase_topic": schemas.MESSAGE,
    "visit_topic": schemas.MESSAGE,
    "record_topic": schemas.MESSAGE,
}


class Dataset:
    """Read-only access to the tables and stored topics in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` to repartition rows that are expensive to parse; see ``read_parquet``."""
        return read_parquet(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name], spread
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        return stream_parquet(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name]
        )

    def topic(self, table_name: str) -> ParquetTopic:
        """Return a table of messages as a topic."""
        return ParquetTopic(self.path(table_name))
