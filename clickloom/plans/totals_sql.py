"""DuckDB SQL for the serving-layer totals."""

from clickloom.plans.common_sql import (
    IS_PURCHASE,
    IS_CLEAN,
    EVENTS,
    INGESTED_EVENTS,
    to_utc_date,
    floor_to,
)
from clickloom.plans.rollup_sql import dense_hours

_IS_LIVE_PURCHASE = f"is_deleted = 0 AND {IS_CLEAN} AND {IS_PURCHASE}"
_LIVE_SUMS = "sum(item_price)::DOUBLE AS amount, count(DISTINCT session_id) AS orders"
_TOTALS = """
    coalesce(sum(amount), 0) AS revenue, coalesce(sum(orders), 0)::BIGINT AS purchases,
    revenue / nullif(purchases, 0) AS aov"""

ALL_TIME_TOTALS = f"""
    SELECT {_TOTALS} FROM (
        SELECT {_LIVE_SUMS} FROM raw_events WHERE {_IS_LIVE_PURCHASE}
        UNION ALL SELECT revenue, purchases FROM hourly_archive)"""

DAILY_TOTALS = f"""
    SELECT event_day, {_TOTALS} FROM (
        SELECT {to_utc_date('seconds')} AS event_day, {_LIVE_SUMS} FROM {EVENTS} WHERE {_IS_LIVE_PURCHASE} GROUP BY event_day
        UNION ALL SELECT {to_utc_date('ts_start')}, revenue, purchases FROM hourly_archive)
    GROUP BY event_day"""

REQUEST_OUTCOMES = f"""
    WITH totals AS ({ALL_TIME_TOTALS}),
    judged AS (
        SELECT request_id, string_split(field_list, ',') AS names,
            CASE WHEN (regexp_full_match(field_list, '[A-Za-z0-9_.,]*')
                    AND regexp_full_match(table_name, '[A-Za-z0-9_.]*')) IS NOT TRUE THEN 'invalid'
                WHEN table_name = 'stats_view' AND list_has_all(['revenue', 'purchases', 'aov'], names) THEN 'ok'
                ELSE 'unknown' END AS outcome
        FROM stats_requests)
    SELECT request_id, outcome,
        CASE WHEN outcome = 'ok' AND 'revenue' IN names THEN (SELECT revenue FROM totals) END AS revenue,
        CASE WHEN outcome = 'ok' AND 'purchases' IN names THEN (SELECT purchases FROM totals) END AS purchases,
        CASE WHEN outcome = 'ok' AND 'aov' IN names THEN (SELECT aov FROM totals) END AS aov
    FROM judged"""

TOTALS_FROM_TOPIC = f"""
    WITH ingested AS MATERIALIZED (SELECT *, {floor_to('max(seconds) OVER ()', 3600)} AS cutoff FROM {INGESTED_EVENTS}),
    added AS MATERIALIZED ({dense_hours('ingested', f'{IS_CLEAN} AND seconds < cutoff')})
    SELECT (SELECT max(cutoff) FROM ingested) AS cutoff_ts, (SELECT count(*) FROM added) AS new_hours,
        (SELECT count(*) FROM ingested WHERE seconds >= cutoff) AS open_rows, {_TOTALS}
    FROM (
        SELECT {_LIVE_SUMS} FROM ingested WHERE seconds >= cutoff AND {_IS_LIVE_PURCHASE}
        UNION ALL SELECT revenue, purchases FROM hourly_archive
        UNION ALL SELECT revenue, purchases FROM added)"""
