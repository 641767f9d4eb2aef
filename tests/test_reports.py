"""Check each report with an exact result against its reference SQL on sample data, edge cases and empty tables."""

import pytest

from clickloom.plans import (
    histories,
    histories_sql,
    records,
    records_sql,
    rollup,
    rollup_sql,
    shop,
    shop_sql,
    topics,
    topics_sql,
    totals,
    totals_sql,
    visits,
    visits_sql,
)
from tests.support import assert_tables_equal, get_physical_plan, run_duckdb_query

REFERENCE_SQL = {
    shop.kpi_windows_exact: shop_sql.STORED_EVENT_WINDOWS,
    shop.kpi_by_item: shop_sql.KPIS_BY_ITEM,
    shop.kpi_by_referer_domain: shop_sql.KPIS_BY_REFERER_DOMAIN,
    shop.session_order_values: shop_sql.SESSION_ORDERS,
    shop.session_funnel: shop_sql.DAILY_FUNNEL,
    shop.distinct_overcount_by_day: shop_sql.DAILY_OVERCOUNT,
    shop.kpi_topic_backfill: shop_sql.WINDOW_MESSAGES,
    shop.kpi_stream_table_upsert: shop_sql.CLICK_TOPIC_WINDOWS,
    topics.click_decode: topics_sql.DECODED_CLICKS,
    topics.click_field_audit: topics_sql.FIELD_AUDIT,
    topics.event_lateness_profile: topics_sql.LATENESS_PROFILE,
    topics.event_hourly_load: topics_sql.HOURLY_LOADS,
    topics.click_stream_ingest: topics_sql.INGESTED_CLICKS,
    topics.topic_offset_replay: topics_sql.LAST_COMPLETE_DAY,
    topics.purchase_topic_snapshot: topics_sql.PURCHASE_TEXTS,
    topics.purchase_stream_decode: topics_sql.DECODED_PURCHASES,
    topics.purchase_totals_stream: topics_sql.PURCHASE_TOTALS,
    rollup.latest_full_hour: rollup_sql.ROLLUP_STATUS,
    rollup.hourly_visitors_dense: rollup_sql.DENSE_VISITORS,
    rollup.event_quality_by_hour: rollup_sql.QUALITY_BY_HOUR,
    rollup.hourly_compaction: rollup_sql.COMPACTED_HOURS,
    rollup.hourly_recompute_upsert: rollup_sql.RECOMPUTED_HOURS,
    rollup.hourly_rollup_backfill: rollup_sql.REBUILT_HOURS,
    rollup.compaction_daily_runs: rollup_sql.NIGHTLY_HOURS,
    rollup.rollup_reconciliation: rollup_sql.RECONCILED_HOURS,
    rollup.raw_events_soft_delete: rollup_sql.MARKED_EVENTS,
    rollup.raw_events_purge: rollup_sql.PURGED_DAYS,
    rollup.referer_month_table: rollup_sql.REFERER_MONTHS,
    rollup.referer_time_range_read: rollup_sql.RECENT_REFERER_HITS,
    totals.merged_stats_view: totals_sql.ALL_TIME_TOTALS,
    totals.merged_stats_by_day: totals_sql.DAILY_TOTALS,
    totals.stats_field_requests: totals_sql.REQUEST_OUTCOMES,
    totals.topic_to_merged_stats: totals_sql.TOTALS_FROM_TOPIC,
    visits.visit_log_parse: visits_sql.VALID_VISITS,
    visits.visit_log_rejects: visits_sql.LINE_OUTCOMES,
    visits.visit_log_shards: visits_sql.SHARD_SIZES,
    visits.domain_daily_traffic: visits_sql.DAILY_DOMAIN_TRAFFIC,
    visits.visit_store_load: visits_sql.LOADED_CELLS,
    visits.visit_store_upsert: visits_sql.MERGED_CELLS,
    visits.visit_store_stream_upsert: visits_sql.MERGED_USERS,
    visits.visit_store_export: visits_sql.EXPORTED_USERS,
    visits.visit_store_latest: visits_sql.LATEST_CELLS,
    visits.visit_store_as_of: visits_sql.CELLS_AS_OF,
    visits.visit_store_histories: visits_sql.CELL_HISTORIES,
    records.visit_records_conformance: records_sql.LINE_OUTCOMES,
    records.visit_records_load: records_sql.CLASS_COUNTS,
    records.visit_records_regroup: records_sql.HISTORY_SPANS,
    histories.url_domains: histories_sql.URL_DOMAINS,
    histories.visit_domain_lists: histories_sql.DOMAIN_LISTS,
    histories.visits_explode: histories_sql.FLATTENED_VISITS,
    histories.gender_age_merge: histories_sql.MERGED_LABELS,
    histories.visit_topic_decode: histories_sql.MESSAGE_DOMAIN_COUNTS,
    histories.domain_audience_by_class: histories_sql.DOMAIN_AUDIENCE,
    histories.label_index: histories_sql.RANKED_LABELS,
    histories.domain_vocabulary: histories_sql.VOCABULARY,
    histories.domain_count_vectors: histories_sql.COUNT_VECTORS,
    histories.vocabulary_coverage: histories_sql.DAILY_COVERAGE,
}


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, any_data, report):
    result_df = report(spark, any_data)
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_query(any_data, REFERENCE_SQL[report])
    )
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if node in plan
    ]
