"""Check that jobs produce the same results when tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from clickloom.jobs import compaction, referers, visit_log, visit_store
from clickloom.operators.histories import build_histories, summarize_histories
from clickloom.operators.records import parse_valid_visit_records
from clickloom.sources.dataset import Dataset
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store
from clickloom.tables import VISIT_STORE
from tests.support import collect_sorted


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(inject_failure, df.schema)


def loaded_visits(lines, output):
    store = Store(output.spark, output.root)
    visit_store.load_visits(lines, store, max_versions=3)
    return store.read(VISIT_STORE)


def written_shards(lines, output):
    visit_log.write_shards(lines, output, shards=4)
    return output.spark.read.text(output.current().path, lineSep="\n")


def gathered_histories(lines, output):
    return summarize_histories(
        output.replace_table(build_histories(parse_valid_visit_records(lines)))
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (compaction.rebuild_hourly, "raw_events"),
        (referers.write_referers, "raw_events"),
        (visit_log.quarantine_rejects, "visit_log"),
        (loaded_visits, "visit_log"),
        (written_shards, "visit_log"),
        (gathered_histories, "visit_records"),
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_data, tmp_path, job, table
):
    df = Dataset(spark, awkward_data).table(table)
    expected = collect_sorted(
        job(df, OutputDirectory(spark, str(tmp_path / "undisturbed")))
    )
    assert (
        expected
        and collect_sorted(
            job(
                fail_first_attempt(df),
                OutputDirectory(spark, str(tmp_path / "disturbed")),
            )
        )
        == expected
    )
