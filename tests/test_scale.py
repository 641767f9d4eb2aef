"""Tests for the query plan and task properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from clickloom.operators import joins, versions
from clickloom.operators.joins import Lookup
from clickloom.plans import histories, rollup, shop, topics, totals, visits
from clickloom.schemas import LONG, build_struct
from clickloom.session import configured
from clickloom.sources import parquet, stored_topics
from clickloom.sources.dataset import Dataset
from tests.support import get_physical_plan, collect_sorted, write_table


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (topics.click_decode, 0),
        (visits.visit_log_parse, 0),
        (histories.visit_domain_lists, 0),
        (topics.click_field_audit, 1),
        (topics.event_lateness_profile, 1),
        (shop.kpi_windows_approx, 1),
        (visits.visit_store_latest, 1),
        (visits.domain_reach_approx, 1),
        (shop.kpi_windows_exact, 2),
        (shop.distinct_overcount_by_day, 2),
        (rollup.latest_full_hour, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample_data, report, shuffles
):
    plan = get_physical_plan(report(spark, sample_data))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)


@pytest.mark.parametrize(
    "report",
    [shop.kpi_windows_exact, shop.session_order_values, totals.merged_stats_view],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, report):
    plan = get_physical_plan(report(spark, sample_data))
    assert (
        "EqualTo(detected_duplicate,0)" in plan
        and "EqualTo(detected_corruption,0)" in plan
    )
    assert "referer" not in plan


def test_exact_kpis_main_shuffle_is_partitioned_by_member(spark, sample_data):
    plan = get_physical_plan(shop.kpi_windows_exact(spark, sample_data))
    assert re.search(r"hashpartitioning\(start_ts\S+, role\S+, member", plan)


def test_filters_do_not_duplicate_parsing(spark, sample_data):
    assert (
        get_physical_plan(topics.event_lateness_profile(spark, sample_data)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(visits.domain_daily_traffic(spark, sample_data)).count(
            "split("
        )
        == 1
    )


def test_as_of_query_limits_versions_before_shuffle(spark, sample_data):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(visits.visit_store_as_of(spark, sample_data)),
    )


def test_hot_key_versions_are_limited_before_shuffle(spark, awkward_data, monkeypatch):
    plans = []

    def lookup_spy(rows, key):
        plans.append(get_physical_plan(rows))
        return Lookup(rows, key)

    monkeypatch.setattr(versions, "Lookup", lookup_spy)
    versions.VersionLimit(Dataset(spark, awkward_data).table("visit_store"))
    assert re.search(r"dense_rank\(ts_ms\S*\), 4097, Partial", plans[-1])
    assert all("url" not in plan for plan in plans)


def test_large_lookup_join_salts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "FACTS_PER_SALT", 100)
    facts_df = spark.range(3000).select(
        "id", when(col("id") % 3 != 0, col("id")).otherwise(0).alias("key")
    )
    lookup = Lookup(
        spark.range(2000).select(
            col("id").alias("key"), (col("id") + 7).alias("value")
        ),
        "key",
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = lookup.join_to(facts_df, spread_by=["id"], how="left")
        assert collect_sorted(joined_df) == collect_sorted(
            facts_df.join(lookup.rows, "key", "left")
        )
        partitions_per_key = (
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert collect_sorted(partitions_per_key.filter("count > 1"), "key") == [(0,)]


def test_read_repartitions_only_when_configured(spark, tmp_path):
    schema = build_struct(n=LONG)
    path = write_table(tmp_path / "numbers.parquet", schema, [[n] for n in range(1000)])
    assert (
        count_plan_nodes(
            get_physical_plan(parquet.read_parquet(spark, path, schema, spread=True)),
            "Exchange",
        )
        == 0
    )
    with configured(spark, {parquet.PARSE_TASKS_CONF: "5"}):
        df = parquet.read_parquet(spark, path, schema, spread=True)
    assert (df.rdd.getNumPartitions(), collect_sorted(df)) == (
        5,
        [(n,) for n in range(1000)],
    )


def test_stream_started_on_small_input_uses_all_cores_for_large_micro_batch(
    spark, feed, run
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def count_nonempty_partitions(batch_df, _):
        partition_counts.append(
            batch_df.select(spark_partition_id()).distinct().count()
        )

    feed.send("first")
    messages_df = run.read(feed.topic)
    for _ in range(num_cores - 1):
        feed.send(*["message"] * 1000)
    run.start(
        "count", messages_df.writeStream.foreachBatch(count_nonempty_partitions)
    ).awaitTermination()
    assert partition_counts == [num_cores]


def test_offset_ranges_use_pushdown_up_to_limit_then_join(
    spark, sample_data, monkeypatch
):
    filtered_df = topics.topic_offset_replay(spark, sample_data)
    monkeypatch.setattr(stored_topics, "PUSHED_RANGES", 1)
    joined_df = topics.topic_offset_replay(spark, sample_data)
    assert "GreaterThanOrEqual(msg_offset" in get_physical_plan(
        filtered_df
    ) and "Join" in get_physical_plan(joined_df)
    assert collect_sorted(filtered_df) == collect_sorted(joined_df)
