"""Shared SQL fragments and expression builders for the DuckDB reference queries."""

from __future__ import annotations

from clickloom.schemas import BOOLEAN, CLICK_FIELDS, INT, LONG, STRING

IS_CLEAN = "detected_duplicate::INT = 0 AND detected_corruption::INT = 0"
IS_PURCHASE = "event_type = 'itemBuyEvent'"

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]"

# Each token is a valid percent-encoded UTF-8 sequence, the longest valid prefix of one, or a run of other text.
_UTF8_CONTINUATION = r"(?:%[89AB][0-9A-F])"
_URL_TOKEN_PATTERN = (
    rf"(?is)%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION}"
    rf"|(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}?"
    rf"|(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[1-3]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}{{0,2}}"
    r"|%[0-9A-F]{2}|[^%]+|%"
)


def remainder(value: str, divisor: int) -> str:
    """Return SQL for the non-negative remainder of ``value`` divided by ``divisor``."""
    return f"((({value}) % {divisor} + {divisor}) % {divisor})"


def floor_to(value: str, width: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``width``."""
    return f"(({value}) - {remainder(value, width)})"


def floor_div(value: str, divisor: int) -> str:
    """Return SQL for integer division that rounds towards negative infinity."""
    return f"({floor_to(f'({value})::HUGEINT', divisor)} // {divisor})::BIGINT"


def to_epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds."""
    return f"floor(epoch({timestamp}))::BIGINT"


def to_utc_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + {floor_div(epoch_seconds, 86400)}::INT)"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def json_object_or_null(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a valid JSON object, and to null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_field(document: str, key: str, data_type=STRING) -> str:
    """Return SQL that extracts a JSON field as ``data_type``. Non-string types yield null on a type mismatch."""
    text = f"json_extract_string({document}, '$.{key}')"
    json_type = f"json_type({document}, '$.{key}')"
    if data_type == STRING:
        return text
    if data_type == BOOLEAN:
        return f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END"
    sql_type = {INT: "INT", LONG: "BIGINT"}[data_type]
    return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {sql_type}) END"


def percent_decode(text: str) -> str:
    """Return SQL that decodes ``%XX`` escapes once, replacing invalid bytes with U+FFFD."""
    tokens = f"regexp_extract_all({text}, '{_URL_TOKEN_PATTERN}')"
    return f"array_to_string([coalesce(TRY(url_decode(token)), chr(65533)) FOR token IN {tokens}], '')"


def decode_utf8(payload: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    escaped = rf"regexp_replace(hex({payload}), '(..)', '%\1', 'g')"
    return f"coalesce(TRY(decode({payload})), {percent_decode(escaped)})"


def with_domain(relation: str, url: str = "url") -> str:
    """Return a subquery over ``relation`` that adds a ``domain`` column extracted from ``url``."""
    decoded = percent_decode(
        trim_whitespace(f"regexp_replace({url}, '(https*://)+', 'http://', 'g')")
    )
    return rf"""(
        SELECT * EXCLUDE (repaired),
            CASE WHEN regexp_matches(repaired, '^[hH][tT][tT][pP][sS]?:')
                THEN regexp_extract(repaired, '^[^:]+://(?:www\.)?([^/?#]*)', 1) END AS domain
        FROM (SELECT *, regexp_replace({decoded}, '^[\x00-\x20]+|[\t\r\n]', '', 'g') AS repaired FROM {relation}))"""


EVENTS = f"(SELECT *, {to_epoch_seconds('ts')} AS seconds FROM raw_events)"
CUTOFF = f"(SELECT {floor_to('max(seconds)', 3600)} FROM {EVENTS})"

CLICKS = f"""(
    SELECT *, {', '.join(f"{json_field('document', key, data_type)} AS {name}" for key, name, data_type in CLICK_FIELDS)}
    FROM (SELECT *, {json_object_or_null('payload')} AS document FROM shop_topic))"""
TIMESTAMPED_CLICKS = f"(SELECT *, {floor_div('ts_ms', 1000)} AS seconds FROM {CLICKS} WHERE ts_ms IS NOT NULL)"
INGESTED_EVENTS = f"(SELECT *, 0 AS is_deleted FROM {TIMESTAMPED_CLICKS} WHERE seconds BETWEEN 0 AND 253402300799)"

PURCHASE_REVENUE = f"coalesce(sum(item_price) FILTER ({IS_PURCHASE}), 0)::BIGINT"
DISTINCT_COUNTS = f"""
    count(DISTINCT party_id) FILTER ({IS_PURCHASE}) AS buyers,
    count(DISTINCT party_id) AS visitors,
    count(DISTINCT session_id) FILTER ({IS_PURCHASE}) AS purchases"""
