"""Test that approximate distinct counts in reports are within tolerance and all other metrics are exact."""

from statistics import fmean

import pytest

from clickloom.plans import shop, shop_sql, totals, totals_sql, visits, visits_sql
from clickloom.plans.common_sql import (
    IS_CLEAN,
    DISTINCT_COUNTS,
    EVENTS,
    PURCHASE_REVENUE,
    TIMESTAMPED_CLICKS,
    to_utc_date,
    with_domain,
)
from tests.support import run_duckdb_query


def index_by_key(table, key):
    rows_by_key = {row[key]: row for row in table.to_pylist()}
    assert len(rows_by_key) == len(table)
    return rows_by_key


def assert_approx_equal(actual, expected, count_columns, relative=0.25, absolute=5):
    relative_errors = []
    for key, row in actual.items():
        for column in count_columns:
            estimate = row[column]
            exact = expected[key][column]
            assert abs(estimate - exact) <= max(relative * exact, absolute) and (
                estimate == 0
            ) == (exact == 0)
            relative_errors += [abs(estimate - exact) / exact] if exact else []
    assert not relative_errors or fmean(relative_errors) <= 0.06


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (shop.kpi_windows_approx, shop_sql.STORED_EVENT_WINDOWS),
        (shop.kpi_stream_update, shop_sql.CLICK_TOPIC_WINDOWS),
        (shop.kpi_stream_complete, shop_sql.CLICK_TOPIC_WINDOWS),
    ],
    ids=["stored", "changed", "series"],
)
def test_approx_window_kpis_are_within_tolerance(spark, any_data, report, statement):
    actual = index_by_key(report(spark, any_data).toArrow(), "start_ts")
    expected = index_by_key(run_duckdb_query(any_data, statement), "start_ts")
    assert actual.keys() == expected.keys()
    assert_approx_equal(actual, expected, ["visitors", "purchases"])
    for start_ts, row in actual.items():
        assert (row["end_ts"], row["revenue"]) == (
            start_ts + 600,
            expected[start_ts]["revenue"],
        )
        has_aov = row["purchases"] and row["revenue"] is not None
        assert row["aov"] == (row["revenue"] / row["purchases"] if has_aov else None)
    estimated_buyers = {
        start_ts: {"buyers": row["cr"] * row["visitors"]}
        for start_ts, row in actual.items()
        if row.get("cr") is not None
    }
    assert_approx_equal(estimated_buyers, expected, ["buyers"])


def test_finalized_windows_include_all_on_time_events(spark, sample_data):
    statement = f"""
        SELECT seconds // 600 * 600 AS start_ts, count(*) FILTER (newest - ts_ms <= 3600000) AS timely,
            count(*) AS events
        FROM (
            SELECT *, max(ts_ms) OVER (ORDER BY arrived_at) AS newest, max(ts_ms) OVER () AS greatest
            FROM {TIMESTAMPED_CLICKS} WHERE {IS_CLEAN})
        GROUP BY start_ts HAVING (start_ts + 600 + 3600) * 1000 < max(greatest)"""
    closed_windows = index_by_key(run_duckdb_query(sample_data, statement), "start_ts")
    expected = index_by_key(
        run_duckdb_query(sample_data, shop_sql.CLICK_TOPIC_WINDOWS), "start_ts"
    )
    actual = index_by_key(
        shop.kpi_stream_watermark(spark, sample_data).toArrow(), "start_ts"
    )
    assert (
        {start_ts for start_ts, window in closed_windows.items() if window["timely"]}
        <= actual.keys()
        <= closed_windows.keys()
    )
    for start_ts, row in actual.items():
        assert (
            closed_windows[start_ts]["timely"]
            <= row["event_count"]
            <= closed_windows[start_ts]["events"]
        )
        assert (
            row["event_count"] < closed_windows[start_ts]["events"]
            or row["revenue"] == expected[start_ts]["revenue"]
        )


def test_empty_topic_has_no_finalized_windows(spark, empty_data):
    assert shop.kpi_stream_watermark(spark, empty_data).isEmpty()


def test_hourly_sketch_rollup_is_within_tolerance(spark, any_data):
    statement = f"""
        SELECT coalesce(day, month, 'all') AS period, {PURCHASE_REVENUE} AS revenue, {DISTINCT_COUNTS}
        FROM (SELECT *, {to_utc_date('seconds')}::VARCHAR AS day, day[:7] AS month FROM {EVENTS} WHERE {IS_CLEAN})
        GROUP BY ROLLUP (month, day)"""
    actual = index_by_key(
        shop.visitor_sketch_rollup(spark, any_data).toArrow(), "period"
    )
    expected = index_by_key(run_duckdb_query(any_data, statement), "period")
    assert {key: row["revenue"] for key, row in actual.items()} == {
        key: row["revenue"] for key, row in expected.items()
    }
    assert_approx_equal(
        actual, expected, ["visitors", "buyers", "purchases"], relative=0.05, absolute=3
    )


def test_approx_domain_reach_is_within_tolerance(spark, any_data):
    statement = f"""
        SELECT domain, count(*) AS visit_count, count(DISTINCT uid) AS users
        FROM {with_domain(f'({visits_sql.VALID_VISITS})')} WHERE domain IS NOT NULL GROUP BY domain"""
    actual = index_by_key(
        visits.domain_reach_approx(spark, any_data).toArrow(), "domain"
    )
    expected = index_by_key(run_duckdb_query(any_data, statement), "domain")
    assert actual.keys() == expected.keys()
    assert_approx_equal(actual, expected, ["visit_count"], relative=0, absolute=0)
    assert_approx_equal(actual, expected, ["users"])


def test_streaming_totals_are_within_tolerance(spark, any_data):
    [actual] = totals.merged_stats_stream(spark, any_data).collect()
    [expected] = run_duckdb_query(any_data, totals_sql.ALL_TIME_TOTALS).to_pylist()
    assert actual.revenue == pytest.approx(expected["revenue"], rel=1e-12)
    assert actual.purchases == actual.archived_purchases + actual.live_purchases
    assert actual.live_purchases == pytest.approx(
        expected["purchases"] - actual.archived_purchases, rel=0.05, abs=3
    )
    assert actual.aov == (
        actual.revenue / actual.purchases if actual.purchases else None
    )
