"""DuckDB SQL for the exact shop KPIs."""

from clickloom.plans.common_sql import (
    IS_PURCHASE,
    IS_CLEAN,
    DISTINCT_COUNTS,
    EVENTS,
    PURCHASE_REVENUE,
    TIMESTAMPED_CLICKS,
    to_utc_date,
    floor_to,
    with_domain,
)

_RATIOS = "buyers / nullif(visitors, 0) AS cr, revenue / nullif(purchases, 0) AS aov"


def _window_kpis_sql(events: str) -> str:
    return f"""
        SELECT start_ts, start_ts + 600 AS end_ts,
            sum(CASE WHEN {IS_PURCHASE} THEN item_price ELSE 0 END)::BIGINT AS revenue, {DISTINCT_COUNTS}, {_RATIOS}
        FROM (SELECT *, {floor_to('seconds', 600)} AS start_ts FROM {events} WHERE {IS_CLEAN})
        GROUP BY start_ts"""


def _summed_counts_sql(window_seconds: int) -> str:
    return f"""(
        SELECT event_day, sum(visitors)::BIGINT AS visitors, sum(purchases)::BIGINT AS purchases
        FROM (
            SELECT {to_utc_date('seconds')} AS event_day, {floor_to('seconds', window_seconds)} AS period, {DISTINCT_COUNTS}
            FROM {EVENTS} WHERE {IS_CLEAN} GROUP BY ALL)
        GROUP BY event_day)"""


STORED_EVENT_WINDOWS = _window_kpis_sql(EVENTS)

CLICK_TOPIC_WINDOWS = _window_kpis_sql(TIMESTAMPED_CLICKS)

WINDOW_MESSAGES = f"SELECT * EXCLUDE (buyers) FROM ({CLICK_TOPIC_WINDOWS})"

KPIS_BY_ITEM = f"""
    SELECT item_id, {PURCHASE_REVENUE} AS revenue, {DISTINCT_COUNTS}, {_RATIOS}
    FROM raw_events WHERE {IS_CLEAN} AND item_id IS NOT NULL GROUP BY item_id"""

KPIS_BY_REFERER_DOMAIN = f"""
    SELECT {to_utc_date('seconds')} AS event_day, domain AS referer_domain,
        {PURCHASE_REVENUE} AS revenue, {DISTINCT_COUNTS}, {_RATIOS}
    FROM {with_domain(EVENTS, 'referer')} WHERE {IS_CLEAN} GROUP BY event_day, domain"""

SESSION_ORDERS = f"""
    SELECT session_id, count(*) AS item_count, count(*) - count(item_price) AS unpriced_count,
        {PURCHASE_REVENUE} AS order_value, min(seconds) AS first_ts, max(seconds) AS last_ts,
        count(DISTINCT {floor_to('seconds', 3600)}) AS hour_count
    FROM {EVENTS} WHERE {IS_CLEAN} AND {IS_PURCHASE} AND session_id IS NOT NULL GROUP BY session_id"""

DAILY_OVERCOUNT = f"""
    SELECT event_day, d.visitors, h.visitors AS hourly_visitors, w.visitors AS window_visitors,
        d.purchases, h.purchases AS hourly_purchases, w.purchases AS window_purchases
    FROM {_summed_counts_sql(86400)} d
    JOIN {_summed_counts_sql(3600)} h USING (event_day)
    JOIN {_summed_counts_sql(600)} w USING (event_day)"""

DAILY_FUNNEL = f"""
    WITH events AS (SELECT * FROM {EVENTS} WHERE {IS_CLEAN} AND session_id IS NOT NULL),
    views AS (
        SELECT *, min(ts) FILTER (event_type = 'itemViewEvent') OVER (PARTITION BY session_id) AS view_ts FROM events),
    baskets AS (
        SELECT *, min(ts) FILTER (event_type = 'itemBasketEvent' AND ts >= view_ts) OVER (PARTITION BY session_id)
            AS basket_ts
        FROM views),
    steps AS (
        SELECT {to_utc_date('min(seconds)')} AS session_day, min(view_ts) AS view_ts, min(basket_ts) AS basket_ts,
            min(ts) FILTER ({IS_PURCHASE} AND ts >= baskets.basket_ts) AS complete_ts, min(ts) FILTER ({IS_PURCHASE}) AS buy_ts
        FROM baskets GROUP BY session_id)
    SELECT session_day, count(*) AS sessions, count(view_ts) AS viewed, count(basket_ts) AS basketed,
        count(complete_ts) AS completed, count(buy_ts) AS buying, completed / nullif(viewed, 0) AS completion_rate
    FROM steps GROUP BY session_day"""
