"""Load visit logs into the versioned visit table and export the table."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from clickloom.operators.joins import Lookup
from clickloom.operators.versions import MAX_VERSIONS, VersionLimit, get_visible_cells
from clickloom.operators.visit_log import UserSample, parse_sampled_cells
from clickloom.schemas import VISIT_CELL
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table, Transaction
from clickloom.sources.workspace import temporary_table
from clickloom.tables import VISIT_STORE

# The ``writer`` value for cells written by a batch job rather than a stream.
_BATCH_WRITER = "batch"


def load_visits(
    lines: DataFrame,
    store: Store,
    sample: UserSample = UserSample(),
    max_versions: int = MAX_VERSIONS,
    table: Table = VISIT_STORE,
) -> None:
    """Overwrite the table with the sampled users' latest visits from the log. Invalid lines are skipped."""
    with _materialize_log_cells(
        lines, sample, _BATCH_WRITER
    ) as cells, store.transaction() as transaction:
        transaction.overwrite(
            table, table.clustered(get_visible_cells(cells, max_versions))
        )
        transaction.marks[_max_versions_marker_key(table)] = max_versions


def upsert_visits(
    lines: DataFrame,
    store: Store,
    sample: UserSample = UserSample(),
    max_versions: int = MAX_VERSIONS,
    table: Table = VISIT_STORE,
) -> None:
    """Upsert a log in one commit, replacing matching versions and evicting the oldest beyond ``max_versions``."""
    with store.transaction() as transaction:
        stage_upsert(transaction, table, lines, sample, max_versions)


def export_visits(
    store: Store,
    output: OutputDirectory,
    max_versions: int = MAX_VERSIONS,
    table: Table = VISIT_STORE,
) -> None:
    """Export the visible cells of the versioned visit table as plain Parquet, overwriting the previous export."""
    output.replace_table(
        get_visible_cells(store.read(table).select(*VISIT_CELL.names), max_versions)
    )


def stage_upsert(
    transaction: Transaction,
    table: Table,
    lines: DataFrame,
    sample: UserSample,
    max_versions: int,
    stream_id: str | None = None,
) -> None:
    """Stage an upsert of the cells parsed from log lines, evicting all cells beyond the version limit.

    Micro-batches with the same ``stream_id`` are treated as one log. Key conflicts within it resolve to the greater
    URL, as they would in a single batch; any other stored cell with a matching key is overwritten.

    The version limit is enforced on the full table once. Later upserts read only the buckets of the incoming users
    and rewrite only the directories in which a cell is replaced or evicted.
    """
    with _materialize_log_cells(lines, sample, stream_id or _BATCH_WRITER) as new_cells:
        min_ts_ms, max_ts_ms, buckets = new_cells.agg(
            F.min("ts_ms"), F.max("ts_ms"), collect_set(table.part())
        ).first()
        if (
            transaction.marks.get(_max_versions_marker_key(table), max_versions + 1)
            <= max_versions
        ):
            table = table.narrowed_to(set(buckets).__contains__)
            user_lookup = Lookup(new_cells.select("uid").distinct(), "uid")
            affected_cells = user_lookup.join_to(
                transaction.read(table), spread_by=["ts_ms"], how="semi"
            )
        else:
            affected_cells = transaction.read(table)
        version_limit = VersionLimit(
            affected_cells.unionByName(new_cells), max_versions
        )
        merge_keys = ["uid", "ts_ms"]

        def find_obsolete_cells(existing_cells: DataFrame) -> DataFrame:
            candidates = version_limit.flagged(existing_cells).filter(
                col("is_surplus") | col("ts_ms").between(min_ts_ms, max_ts_ms)
            )
            joined_df = candidates.join(
                new_cells.select(*merge_keys, lit(True).alias("is_replaced")),
                merge_keys,
                "left",
            )
            return joined_df.filter(col("is_surplus") | col("is_replaced"))

        def merge_cells(existing_cells: DataFrame) -> DataFrame:
            is_same_stream = (
                col("writer").eqNullSafe(stream_id) if stream_id else lit(False)
            )
            candidates = existing_cells.withColumn(
                "logged", is_same_stream
            ).unionByName(new_cells.withColumn("logged", lit(True)))
            deduped_df = (
                version_limit.visible(candidates)
                .groupBy(*merge_keys)
                .agg(F.max(struct("logged", "url", "writer")).alias("best"))
            )
            return table.clustered(
                deduped_df.select(*merge_keys, "best.url", "best.writer")
            )

        transaction.claim(table)
        transaction.rewrite(table, find_obsolete_cells, merge_cells)
        transaction.marks[_max_versions_marker_key(table)] = max_versions


def _materialize_log_cells(
    lines: DataFrame, sample: UserSample, writer: str
) -> AbstractContextManager[DataFrame]:
    """Materialize the sampled cells in a temporary table so the much larger log is parsed only once."""
    return temporary_table(
        parse_sampled_cells(lines, sample).withColumn("writer", lit(writer)), "cells"
    )


def _max_versions_marker_key(table: Table) -> str:
    """Return the key of the marker that records the table's maximum number of versions per user."""
    return f"{table.name}.max_versions"
