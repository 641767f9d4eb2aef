"""Register the statistics view and other table views, and serve requests for their fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import parse_json

from clickloom.operators.stats import MERGED_TOTALS_SQL, STATS_VIEW, process_requests
from clickloom.schemas import STATS_REQUEST
from clickloom.sources.literals import create_literal_df
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table
from clickloom.sources.views import create_parquet_view, create_store_view
from clickloom.sources.workspace import checkpoint_df
from clickloom.tables import HOURLY_ARCHIVE, RAW_EVENTS, live_rows


def register_store_stats_view(
    store: Store, raw: Table = RAW_EVENTS, hourly: Table = HOURLY_ARCHIVE
) -> DataFrame:
    """Register ``stats_view`` over the store's raw and hourly tables and return its current contents.

    Each read lists only the live and hourly directories of a single commit. The view refreshes on every commit from
    this process; call again to pick up commits from other processes.
    """

    def read_totals() -> DataFrame:
        snapshot = store.snapshot()
        live_events = snapshot.read(raw.narrowed_to(live_rows))
        return store.spark.sql(
            MERGED_TOTALS_SQL, raw_events=live_events, hourly=snapshot.read(hourly)
        )

    create_store_view(store.spark, STATS_VIEW, store.root, read_totals)
    return store.spark.table(STATS_VIEW)


def register_parquet_stats_view(
    spark: SparkSession, raw_path: str, hourly_path: str
) -> DataFrame:
    """Register ``stats_view`` over two plain Parquet tables; see ``register_store_stats_view``."""
    create_parquet_view(
        spark, STATS_VIEW, MERGED_TOTALS_SQL, raw_events=raw_path, hourly=hourly_path
    )
    return spark.table(STATS_VIEW)


def register_table_view(store: Store, table: Table) -> None:
    """Register a stored table as a view of the same name, refreshed as in ``register_store_stats_view``."""
    create_store_view(store.spark, table.name, store.root, lambda: store.read(table))


def register_parquet_view(spark: SparkSession, name: str, path: str) -> None:
    """Register a plain Parquet table as a view that always reflects its current files."""
    create_parquet_view(spark, name, "SELECT * FROM {table}", table=path)


def query_view(
    spark: SparkSession,
    field_list: str | None,
    table_name: str | None,
    served: Sequence[str] = (STATS_VIEW,),
) -> DataFrame:
    """Return the response rows for a single request for fields of a ``served`` view; see ``process_requests``."""
    return _build_responses(
        create_literal_df(spark, STATS_REQUEST, [(0, field_list, table_name)]), served
    )


def answer(spark: SparkSession, field_list: str | None, table_name: str | None) -> str:
    """Return the JSON response to one totals request: an object mapping fields to values, or one with an ``error``."""
    return query_view(spark, field_list, table_name).first().answer


def write_responses(
    requests: DataFrame, output: OutputDirectory, served: Sequence[str] = (STATS_VIEW,)
) -> DataFrame:
    """Process a batch of requests, reading each ``served`` view once, and write the responses as JSON Lines."""
    responses = checkpoint_df(_build_responses(requests, served))
    output.replace_json_lines(
        responses.select("request_id", parse_json("answer").alias("answer"))
    )
    return responses


def _build_responses(requests: DataFrame, served: Sequence[str]) -> DataFrame:
    return process_requests(
        requests, {name: requests.sparkSession.table(name) for name in served}
    )
