"""CLI commands. Library functions are registered directly or through wrappers that open their input."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas, tables
from clickloom.functions.avro import RecordSchema
from clickloom.jobs import (
    chain,
    compaction,
    event_load,
    nightly,
    records,
    referers,
    serving,
    snapshots,
    visit_store,
)
from clickloom.jobs.scoring import score_store
from clickloom.jobs.visit_log import quarantine_rejects, write_shards
from clickloom.operators.histories import explode_visits, build_histories
from clickloom.operators.hourly import reconcile_hours
from clickloom.operators.records import parse_valid_visit_records
from clickloom.operators.stats import STATS_VIEW
from clickloom.operators.versions import MAX_VERSIONS, collect_user_histories
from clickloom.operators.visit_log import NUM_SHARDS, UserSample
from clickloom.plans.catalog import REPORTS
from clickloom.profiles import evaluation, training, tuning
from clickloom.profiles.features import to_training_examples
from clickloom.profiles.model import ProfileModel, Hyperparameters
from clickloom.sources.files import FileSystemClient
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.parquet import read_parquet, stream_parquet
from clickloom.sources.store import Store, Table, is_store_path
from clickloom.sources.text_files import read_json_lines, read_lines, stream_lines
from clickloom.sources.topics import Sink, Topic
from clickloom.streaming import figures, ingest, scoring
from clickloom.streaming.runs import StreamConfig


def report(
    spark: SparkSession, name: str, data: str, output: OutputDirectory | None = None
) -> DataFrame:
    """Run a named report on a dataset directory, show the first rows and optionally write the full result."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name}; choose from {', '.join(sorted(REPORTS))}"
        )
    report_df = REPORTS[name](spark, data)
    return output.replace_table(report_df) if output else report_df


def reports() -> list[str]:
    """List the available reports."""
    return [
        f"{name}: {inspect.getdoc(func).splitlines()[0]}"
        for name, func in sorted(REPORTS.items())
    ]


def replay_day(topic: Topic, sink: Sink, positions: OutputDirectory) -> None:
    """Replay the messages from a topic's last complete UTC day and record their offset ranges."""
    sink.write(
        snapshots.replay_last_day(topic, positions).select(
            col("payload").alias("value")
        )
    )


def rebuild_hourly(
    store: Store, output: OutputDirectory, raw: Table = tables.RAW_EVENTS
) -> DataFrame:
    """Rebuild the hourly KPIs from all retained raw events."""
    return compaction.rebuild_hourly(store.read(raw), output)


def reconcile(
    store: Store, raw: Table = tables.RAW_EVENTS, hourly: Table = tables.HOURLY_ARCHIVE
) -> DataFrame:
    """Show the rolled-up hours whose revenue differs between the hourly and raw tables."""
    snapshot = store.snapshot()
    return (
        reconcile_hours(snapshot.read(raw), snapshot.read(hourly))
        .filter("difference != 0")
        .orderBy("ts_start")
    )


def stats(
    store: Store,
    fields: str,
    view: str = STATS_VIEW,
    raw: Table = tables.RAW_EVENTS,
    hourly: Table = tables.HOURLY_ARCHIVE,
) -> str:
    """Return the requested fields of the statistics view as a JSON object."""
    serving.register_store_stats_view(_require_existing_store(store), raw, hourly)
    return serving.answer(store.spark, fields, view)


def request_fields(
    store: Store,
    fields: str,
    view: str,
    output: OutputDirectory,
    raw: Table = tables.RAW_EVENTS,
    hourly: Table = tables.HOURLY_ARCHIVE,
) -> None:
    """Write the requested fields of the statistics view or the hourly table as JSON Lines."""
    serving.register_store_stats_view(_require_existing_store(store), raw, hourly)
    serving.register_table_view(store, hourly)
    response_df = serving.query_view(
        store.spark, fields, view, served=[STATS_VIEW, hourly.name]
    )
    output.replace(response_df.select("answer").write.text)


def stream_file_totals(
    raw_path: str, hourly_path: str, sink: Sink, run: StreamConfig
) -> StreamingQuery:
    """Publish all-time totals as Parquet files of raw events arrive in a directory outside any store."""
    if is_store_path(run.spark, raw_path):
        raise ValueError(
            f"{raw_path} belongs to a store, whose rewritten rows would count again; use stream-totals"
        )
    raw_events = stream_parquet(run.spark, raw_path, schemas.RAW_EVENT)
    return figures.publish_totals(
        raw_events, read_parquet(run.spark, hourly_path, schemas.HOURLY_KPIS), sink, run
    )


def write_referers(
    store: Store, output: OutputDirectory, raw: Table = tables.RAW_EVENTS
) -> DataFrame:
    """Write the referer time series, partitioned by month."""
    return referers.summarize_months(referers.write_referers(store.read(raw), output))


def referer_hits(output: OutputDirectory, start: int, end: int) -> DataFrame:
    """Show the top referers by hit count for a time range of the referer time series."""
    return referers.count_referer_hits(
        referers.read_referers(output), start, end
    ).orderBy("hits", ascending=False)


def load_visits(
    path: str,
    store: Store,
    sample: UserSample,
    max_versions: int = MAX_VERSIONS,
    table: Table = tables.VISIT_STORE,
) -> None:
    """Overwrite the versioned visit table with one user sample from a directory of TSV logs."""
    visit_store.load_visits(
        read_lines(store.spark, path), store, sample, max_versions, table
    )


def upsert_visits(
    path: str,
    store: Store,
    sample: UserSample,
    max_versions: int = MAX_VERSIONS,
    table: Table = tables.VISIT_STORE,
) -> None:
    """Upsert a directory of TSV logs into the versioned visit table."""
    visit_store.upsert_visits(
        read_lines(store.spark, path), store, sample, max_versions, table
    )


def stream_visits(
    path: str,
    store: Store,
    run: StreamConfig,
    sample: UserSample,
    max_versions: int = MAX_VERSIONS,
) -> StreamingQuery:
    """Upsert TSV logs into the versioned visit table as they arrive in a directory."""
    return ingest.ingest_visit_log(
        stream_lines(store.spark, path), store, run, sample, max_versions
    )


def export_histories(
    store: Store, output: OutputDirectory, table: Table = tables.VISIT_STORE
) -> None:
    """Export each user's history from the versioned visit table as a JSON message for scoring."""
    output.replace_json_lines(collect_user_histories(store.read(table)))


def shard_log(
    path: str, output: OutputDirectory, shards: int = NUM_SHARDS
) -> DataFrame:
    """Split a directory of TSV logs into shards, one per user sample."""
    return write_shards(read_lines(output.spark, path), output, shards)


def check_log(path: str, output: OutputDirectory) -> DataFrame:
    """Quarantine invalid lines from a directory of TSV logs and count lines by validation result."""
    return quarantine_rejects(read_lines(output.spark, path), output)


def export_records(path: str, output: OutputDirectory) -> None:
    """Flatten labelled histories in JSON Lines format into an export with one JSON visit record per line."""
    histories = read_json_lines(output.spark, path, schemas.LABELLED_HISTORY)
    output.replace_json_lines(
        explode_visits(histories).select(*schemas.VISIT_RECORD.names)
    )


def regroup_records(path: str, output: OutputDirectory) -> None:
    """Group a JSON Lines visit export back into labelled histories and write them as JSON Lines for training."""
    output.replace_json_lines(
        build_histories(parse_valid_visit_records(read_lines(output.spark, path)))
    )


def check_records(path: str, output: OutputDirectory) -> DataFrame:
    """Validate a JSON Lines visit export against both schema versions and quarantine invalid lines."""
    return records.validate_export(read_lines(output.spark, path), output)


def publish_records(
    spark: SparkSession,
    path: str,
    schema_path: str,
    schema_id: int,
    sink: Sink,
    folder: str,
) -> None:
    """Publish a JSON Lines export as Avro-encoded messages."""
    schema = RecordSchema.from_json(
        schema_id, FileSystemClient(spark).read_text(schema_path)
    )
    records.publish_export(read_lines(spark, path), schema, sink, folder)


def train(
    spark: SparkSession,
    path: str,
    model_path: str,
    settings: Hyperparameters,
    panel: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Train the classifier on labelled histories in JSON Lines format and replace the saved model."""
    examples = _examples(spark, path, panel)
    return evaluation.build_class_report(
        training.train(examples, model_path, settings, tasks), examples
    )


def tune(
    spark: SparkSession, path: str, model_path: str, panel: str | None = None
) -> DataFrame:
    """Tune the classifier's hyperparameters by cross-validation and replace the saved model with the best one."""
    return tuning.tune(_examples(spark, path, panel), model_path)


def evaluate(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Evaluate the saved classifier's accuracy on labelled histories in JSON Lines format."""
    examples = to_training_examples(
        read_json_lines(spark, path, schemas.LABELLED_HISTORY)
    )
    return evaluation.build_accuracy_report(
        ProfileModel.load(spark, model_path), examples
    )


def score_visits(
    model_path: str,
    store: Store,
    output: OutputDirectory,
    table: Table = tables.VISIT_STORE,
) -> DataFrame:
    """Predict a label for every user in the versioned visit table."""
    return score_store(store.read(table), model_path, output)


def adopt(store: Store, kind: str, path: str) -> None:
    """Initialize a stored table from existing Parquet data without copying it."""
    store.adopt(tables.get_table(kind), path)


def show(store: Store, kind: str) -> DataFrame:
    """Show the first rows of a stored table."""
    return store.read(tables.get_table(kind))


def consolidate(store: Store, kind: str) -> None:
    """Compact the small files created by appends to a stored table."""
    store.consolidate(tables.get_table(kind))


def unreferenced(
    store: Store | None = None, output: OutputDirectory | None = None
) -> list[str]:
    """List the unreferenced directories of a store or output, which can be deleted when no job is using it."""
    return [
        directory
        for owner in (store, output)
        if owner
        for directory in owner.unreferenced()
    ]


def current(output: OutputDirectory) -> str:
    """Print the path to the current version of an output or model."""
    return output.current().path


def _require_existing_store(store: Store) -> Store:
    if not store.snapshot().version:
        raise FileNotFoundError(f"there is no store at {store.root}")
    return store


def _examples(spark: SparkSession, path: str, panel: str | None) -> DataFrame:
    histories = read_json_lines(spark, path, schemas.LABELLED_HISTORY)
    return training.prepare_examples(
        histories,
        read_json_lines(spark, panel, schemas.PANEL_HISTORY) if panel else None,
    )


COMMANDS: dict[str, Callable] = {
    "report": report,
    "reports": reports,
    "preview": snapshots.preview_topic,
    "replay-day": replay_day,
    "kpi-updates": figures.publish_changed_windows,
    "kpi-series": figures.publish_window_series,
    "kpi-final": figures.publish_final_windows,
    "kpi-table": figures.maintain_exact_windows,
    "kpi-backfill": snapshots.backfill_windows,
    "ingest-purchases": ingest.ingest_purchases,
    "purchase-totals": figures.publish_purchase_totals,
    "load-events": event_load.load_events,
    "load-click-files": event_load.load_click_files,
    "ingest-clicks": ingest.ingest_clicks,
    "compact": compaction.compact,
    "catch-up": nightly.catch_up,
    "recompute-hours": compaction.recompute_hours,
    "rebuild-hourly": rebuild_hourly,
    "soft-delete": compaction.soft_delete,
    "reconcile": reconcile,
    "purge": compaction.purge,
    "refresh-totals": chain.refresh_totals,
    "stats": stats,
    "request-fields": request_fields,
    "stream-totals": figures.publish_store_totals,
    "stream-file-totals": stream_file_totals,
    "write-referers": write_referers,
    "referer-hits": referer_hits,
    "load-visits": load_visits,
    "upsert-visits": upsert_visits,
    "stream-visits": stream_visits,
    "export-visits": visit_store.export_visits,
    "export-histories": export_histories,
    "shard-log": shard_log,
    "check-log": check_log,
    "export-records": export_records,
    "regroup-records": regroup_records,
    "check-records": check_records,
    "load-records": records.load_export,
    "publish-records": publish_records,
    "consume-records": ingest.ingest_visit_records,
    "ingest-histories": ingest.ingest_histories,
    "train": train,
    "tune": tune,
    "evaluate": evaluate,
    "score-visits": score_visits,
    "score-stream": scoring.publish_predictions,
    "score-table": scoring.store_predictions,
    "audience": scoring.publish_audience,
    "adopt": adopt,
    "show": show,
    "consolidate": consolidate,
    "unreferenced": unreferenced,
    "current": current,
}
