"""DuckDB SQL for the click and purchase topic reports."""

from clickloom.plans.common_sql import (
    IS_PURCHASE,
    IS_CLEAN,
    CLICKS,
    INGESTED_EVENTS,
    TIMESTAMPED_CLICKS,
    floor_to,
    json_field,
    json_object_or_null,
    to_epoch_seconds,
    decode_utf8,
)
from clickloom.schemas import CLICK, CLICK_FIELDS, INT

DECODED_CLICKS = (
    f"SELECT msg_partition, msg_offset, {', '.join(CLICK.names)} FROM {CLICKS}"
)

FIELD_AUDIT = f"WITH clicks AS MATERIALIZED {CLICKS} " + " UNION ALL ".join(f"""
    SELECT '{key}' AS field_name, count({name}) AS filled,
        count(document) FILTER (coalesce(json_type(document, '$.{key}'), 'NULL') = 'NULL') AS absent,
        count(*) FILTER ({name} IS NULL AND json_type(document, '$.{key}') <> 'NULL') AS mistyped,
        count(*) - count(document) AS unreadable
    FROM clicks""" for key, name, _ in CLICK_FIELDS)

_DELAYS = f"(SELECT *, epoch_ms(arrived_at)::HUGEINT - ts_ms AS delay FROM {TIMESTAMPED_CLICKS} WHERE {IS_CLEAN})"

LATENESS_PROFILE = f"WITH kept AS MATERIALIZED {_DELAYS} " + " UNION ALL ".join(f"""
    SELECT {allowed_seconds} AS allowed_seconds, count(*) FILTER (delay > {allowed_seconds} * 1000) AS late_events,
        coalesce(sum(item_price) FILTER (delay > {allowed_seconds} * 1000 AND {IS_PURCHASE}), 0)::BIGINT AS late_revenue,
        late_events / nullif(count(*), 0) AS late_share
    FROM kept""" for allowed_seconds in (0, 10, 600, 3600, 21600, 86400))

HOURLY_LOADS = f"""
    SELECT {floor_to(to_epoch_seconds('arrived_at') + ' + 1800', 3600)} + 1800 AS run_ts,
        count(document) AS loaded, count(*) - count(document) AS rejected,
        min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, coalesce(sum(item_price), 0)::BIGINT AS price_sum
    FROM {CLICKS} GROUP BY run_ts"""

INGESTED_CLICKS = f"""
    SELECT msg_partition, msg_offset, seconds AS ts_s, party_id, session_id, event_type, item_price,
        detected_duplicate::INT AS detected_duplicate, detected_corruption::INT AS detected_corruption, is_deleted
    FROM {INGESTED_EVENTS}"""

LAST_COMPLETE_DAY = f"""
    WITH messages AS (SELECT *, {to_epoch_seconds('arrived_at')} AS arrival FROM shop_topic),
    dated AS (SELECT *, {floor_to('max(arrival) OVER ()', 86400)} AS midnight FROM messages)
    SELECT msg_partition, msg_offset, payload FROM dated
    WINDOW w AS (PARTITION BY msg_partition)
    QUALIFY msg_offset >= min(msg_offset) FILTER (arrival >= midnight - 86400) OVER w
        AND coalesce(msg_offset < min(msg_offset) FILTER (arrival >= midnight) OVER w, true)"""

PURCHASE_TEXTS = f"SELECT msg_partition, msg_offset, {decode_utf8('payload')} AS message FROM purchase_topic"

DECODED_PURCHASES = f"""
    SELECT msg_partition, msg_offset,
        {json_field('notice', 'purchase', INT)} AS purchase, {json_field('notice', 'item_url')} AS item_url
    FROM (SELECT *, {json_object_or_null('message')} AS notice FROM ({PURCHASE_TEXTS}))"""

PURCHASE_TOTALS = f"""
    SELECT item_url, count(*) AS messages, count(*) - count(purchase) AS unusable,
        coalesce(sum(purchase), 0)::BIGINT AS units
    FROM ({DECODED_PURCHASES}) WHERE item_url IS NOT NULL GROUP BY item_url"""
