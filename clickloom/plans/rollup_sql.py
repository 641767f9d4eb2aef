"""DuckDB reference queries for the raw event and hourly rollup reports."""

from clickloom.plans.common_sql import (
    IS_PURCHASE,
    IS_CLEAN,
    CUTOFF,
    DISTINCT_COUNTS,
    EVENTS,
    PURCHASE_REVENUE,
    to_utc_date,
    floor_to,
    to_epoch_seconds,
)

_HOUR = floor_to("seconds", 3600)

_HOURLY_COLUMNS = """
    ts_start, ts_start + 3600 AS ts_end, coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(buyers, 0) AS buyers,
    coalesce(purchases, 0) AS purchases, coalesce(visitors, 0) AS visitors,
    coalesce(buyers / nullif(visitors, 0), 0) AS cr, coalesce(revenue / nullif(purchases, 0), 0) AS aov"""


def _dense_hours_by_run(events: str) -> str:
    return f"""
        WITH figures AS (
            SELECT run_ts, {_HOUR} AS ts_start, {PURCHASE_REVENUE} AS revenue, {DISTINCT_COUNTS},
                bool_or({IS_PURCHASE}) AS has_purchase
            FROM {events} GROUP BY ALL),
        spine AS (
            SELECT run_ts, unnest(generate_series(min(ts_start), max(ts_start), 3600)) AS ts_start
            FROM figures WHERE has_purchase GROUP BY run_ts)
        SELECT run_ts, {_HOURLY_COLUMNS} FROM spine LEFT JOIN figures USING (run_ts, ts_start)"""


def dense_hours(events: str, condition: str) -> str:
    """Return SQL for gap-filled hourly metrics of events matching ``condition``, from the first to the last purchase."""
    filtered_events = f"(SELECT *, 0 AS run_ts FROM {events} WHERE {condition})"
    return f"SELECT * EXCLUDE (run_ts) FROM ({_dense_hours_by_run(filtered_events)})"


ROLLUP_STATUS = f"""
    SELECT max(seconds) AS latest_ts, {CUTOFF} AS cutoff_ts,
        count(*) FILTER (is_deleted = 0 AND seconds < {CUTOFF}) AS pending_rows,
        count(*) FILTER (is_deleted = 0 AND seconds >= {CUTOFF}) AS open_rows
    FROM {EVENTS}"""

DENSE_VISITORS = f"""
    WITH clean AS (SELECT {_HOUR} AS hour, party_id FROM {EVENTS} WHERE {IS_CLEAN}),
    spine AS (SELECT unnest(generate_series(min(hour), max(hour), 3600)) AS ts_start FROM clean)
    SELECT ts_start, ts_start + 3600 AS ts_end, count(hour) AS event_count, count(DISTINCT party_id) AS visitors
    FROM spine LEFT JOIN clean ON hour = ts_start GROUP BY ts_start"""

QUALITY_BY_HOUR = f"""
    SELECT {_HOUR} AS ts_start, count(*) FILTER ({IS_CLEAN}) AS clean_rows,
        count(*) FILTER (detected_duplicate = 1 AND detected_corruption IS DISTINCT FROM 1) AS duplicate_rows,
        count(*) FILTER (detected_corruption = 1) AS corrupt_rows,
        count(*) - clean_rows - duplicate_rows - corrupt_rows AS unknown_rows,
        coalesce(sum(item_price) FILTER ({IS_PURCHASE} AND ({IS_CLEAN}) IS NOT TRUE), 0)::BIGINT AS dropped_revenue
    FROM {EVENTS} GROUP BY ts_start"""

REBUILT_HOURS = dense_hours(EVENTS, f"{IS_CLEAN} AND seconds < {CUTOFF}")

COMPACTED_HOURS = f"""
    SELECT * FROM hourly_archive
    UNION ALL {dense_hours(EVENTS, f'{IS_CLEAN} AND is_deleted = 0 AND seconds < {CUTOFF}')}"""

RECOMPUTED_HOURS = f"""
    WITH touched AS (
        SELECT {_HOUR} AS ts_start, {PURCHASE_REVENUE} AS revenue, {DISTINCT_COUNTS}
        FROM {EVENTS} WHERE {IS_CLEAN} AND seconds < {CUTOFF} GROUP BY ts_start HAVING bool_or(is_deleted = 0))
    SELECT * FROM hourly_archive ANTI JOIN touched USING (ts_start)
    UNION ALL SELECT {_HOURLY_COLUMNS} FROM touched"""

_EVENTS_BY_NIGHTLY_RUN = f"""(
    WITH loaded AS MATERIALIZED (SELECT *, {to_epoch_seconds('loaded_at')} AS loaded, row_number() OVER () AS id FROM {EVENTS}),
    midnights AS (
        SELECT unnest(generate_series({floor_to('min(loaded)', 86400)} + 86400, max(loaded) + 86400, 86400)) AS run_ts
        FROM loaded),
    runs AS (
        SELECT run_ts, {floor_to('max(seconds)', 3600)} AS cutoff
        FROM midnights JOIN loaded ON loaded < run_ts GROUP BY run_ts)
    SELECT * FROM loaded JOIN runs ON loaded < run_ts AND seconds < cutoff
    WHERE {IS_CLEAN} AND is_deleted = 0 QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id))"""

NIGHTLY_HOURS = _dense_hours_by_run(_EVENTS_BY_NIGHTLY_RUN)

RECONCILED_HOURS = f"""
    WITH rolled_up AS (
        SELECT {_HOUR} AS ts_start, count(*) AS deleted_rows,
            coalesce(sum(item_price) FILTER ({IS_CLEAN} AND {IS_PURCHASE}), 0)::BIGINT AS raw_revenue
        FROM {EVENTS} WHERE is_deleted = 1 GROUP BY ALL)
    SELECT ts_start, deleted_rows, raw_revenue, count(revenue) AS hourly_rows,
        coalesce(sum(revenue), 0) AS hourly_revenue, hourly_revenue - raw_revenue AS difference
    FROM rolled_up LEFT JOIN hourly_ledger USING (ts_start) GROUP BY ts_start, deleted_rows, raw_revenue"""

MARKED_EVENTS = f"""
    SELECT seconds AS ts_s, party_id, page_view_id, event_type, item_price,
        CASE WHEN seconds < {CUTOFF} THEN 1 ELSE is_deleted END AS is_deleted
    FROM {EVENTS}"""

PURGED_DAYS = f"""
    SELECT {to_utc_date('seconds')} AS event_day, count(*) FILTER (is_deleted <> 1) AS kept_rows,
        count(*) FILTER (is_deleted = 1) AS purged_rows, min(seconds) FILTER (is_deleted <> 1) AS first_kept_ts
    FROM {EVENTS} GROUP BY event_day"""

REFERER_MONTHS = f"""
    SELECT strftime({to_utc_date('seconds')}, '%Y%m')::INT AS year_month, count(*) AS row_count,
        count(referer) AS referer_count, min(seconds) AS first_ts, max(seconds) AS last_ts
    FROM {EVENTS} GROUP BY year_month"""

RECENT_REFERER_HITS = f"""
    SELECT referer, count(*) AS hits, min(seconds) AS first_ts, max(seconds) AS last_ts
    FROM {EVENTS} WHERE referer IS NOT NULL AND {CUTOFF} - seconds BETWEEN 1 AND 72 * 3600 GROUP BY referer"""
