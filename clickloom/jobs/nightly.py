"""Backfill nightly rollups, reproducing the result each run would have had at its scheduled midnight."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import DAY, floor_to, hour_start, timestamp_literal
from clickloom.jobs.compaction import stage_soft_delete
from clickloom.operators.events import is_clean, is_live
from clickloom.operators.hourly import is_before_cutoff, roll_up
from clickloom.schemas import LONG, build_struct
from clickloom.sources.literals import create_literal_df
from clickloom.sources.store import Store, Table
from clickloom.tables import (
    HOURLY_ARCHIVE_BY_RUN,
    NIGHTLY_RUNS,
    RAW_EVENTS,
    deleted_partition,
    live_rows,
)

MAX_RUNS_PER_BATCH = 64


class NightlyRun(NamedTuple):
    """A midnight run with newly loaded rows. Subsequent runs through ``last_idle_ts`` have no new data."""

    run_ts: int
    cutoff_ts: int
    last_idle_ts: int

    def reaches(self) -> Column:
        """Return a predicate for raw rows that were loaded before this run and fall in a closed hour."""
        return (col("loaded_at") < timestamp_literal(self.run_ts)) & is_before_cutoff(
            self.cutoff_ts
        )


def get_pending_runs(
    raw_events: DataFrame, last_completed: NightlyRun | None = None
) -> list[NightlyRun]:
    """Return one run per load date in chronological order, including ``last_completed`` if given."""
    next_midnight = floor_to(unix_seconds("loaded_at"), DAY) + DAY
    latest_hours = dict(
        raw_events.groupBy(next_midnight).agg(hour_start(F.max("ts"))).collect()
    )
    if last_completed:
        latest_hours[last_completed.run_ts] = max(
            last_completed.cutoff_ts,
            latest_hours.get(last_completed.run_ts, last_completed.cutoff_ts),
        )
    days = sorted(latest_hours.items())
    run_times = [run_ts for run_ts, _ in days]
    cutoffs = accumulate((latest_hour for _, latest_hour in days), max)
    last_idle_times = [run_ts - DAY for run_ts in run_times[1:]] + run_times[-1:]
    return [NightlyRun(*run) for run in zip(run_times, cutoffs, last_idle_times)]


def catch_up(
    store: Store,
    raw: Table = RAW_EVENTS,
    hourly: Table = HOURLY_ARCHIVE_BY_RUN,
    ledger: Table = NIGHTLY_RUNS,
    runs_per_pass: int = MAX_RUNS_PER_BATCH,
) -> None:
    """Execute all nightly runs missing from the ``ledger`` table and record each with its cutoff.

    Each row is assigned to the first run it is eligible for, so a batch of runs shares one raw table scan and commit.
    Soft-deleted rows from days before the last run's cutoff cannot affect later cutoffs, so their partitions are pruned.
    """
    last_run_aggs = (
        F.max("run_ts"),
        F.max("cutoff_ts"),
        deleted_partition(F.max("cutoff_ts")),
    )
    last_run_ts, cutoff_ts, min_partition = (
        store.read(ledger).agg(*last_run_aggs).first()
    )
    if last_run_ts is None:
        runs = get_pending_runs(store.read(raw))
    else:
        recent_events = store.read(
            raw.narrowed_to(
                lambda partition: live_rows(partition) or partition >= min_partition
            )
        )
        runs = get_pending_runs(
            recent_events, NightlyRun(last_run_ts, cutoff_ts, last_run_ts)
        )
        runs = [
            run._replace(run_ts=max(run.run_ts, last_run_ts + DAY))
            for run in runs
            if run.last_idle_ts > last_run_ts
        ]
    for start in range(0, len(runs), runs_per_pass):
        _execute_run_batch(
            store, runs[start : start + runs_per_pass], raw, hourly, ledger
        )


def _execute_run_batch(
    store: Store, runs: Sequence[NightlyRun], raw: Table, hourly: Table, ledger: Table
) -> None:
    first_eligible_run = coalesce(
        *[when(run.reaches(), lit(run.run_ts).cast("long")) for run in runs]
    )
    runs_df = create_literal_df(
        store.spark, build_struct(**dict.fromkeys(NightlyRun._fields, LONG)), runs
    )
    run_times = explode(sequence("run_ts", "last_idle_ts", lit(DAY)))
    with store.transaction() as transaction:
        eligible_events = transaction.read(raw.narrowed_to(live_rows)).filter(
            runs[-1].reaches() & is_live() & is_clean()
        )
        transaction.append(
            hourly,
            roll_up(
                eligible_events.withColumn("run_ts", first_eligible_run), by=["run_ts"]
            ),
        )
        stage_soft_delete(transaction, raw, runs[-1].reaches())
        transaction.claim(ledger)
        transaction.append(ledger, runs_df.withColumn("run_ts", run_times))
