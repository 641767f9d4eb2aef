"""DuckDB reference queries for the reports on the JSON Lines export of labelled visits."""

from clickloom.plans.common_sql import json_field, json_object_or_null
from clickloom.schemas import LONG

_RECORDS = f"""(
    SELECT document, {json_field('document', 'uid')} AS uid, {json_field('document', 'gender_age')} AS gender_age,
        {json_field('document', 'url')} AS url, {json_field('document', 'timestamp_s', LONG)} AS timestamp_s,
        {json_field('document', 'timestamp', LONG)} AS timestamp_ms,
        [coalesce(kind, 'NULL') FOR kind IN json_type(document, ['$.uid', '$.gender_age', '$.url'])] AS texts,
        [coalesce(kind, 'NULL') FOR kind IN json_type(document, ['$.timestamp_s', '$.timestamp'])] AS times,
        CASE WHEN NOT starts_with(line, '{{') THEN 'skipped' WHEN document IS NULL THEN 'broken'
            WHEN list_distinct(texts) = ['VARCHAR'] AND timestamp_s IS NOT NULL THEN 'version_2'
            WHEN list_distinct(texts) = ['VARCHAR'] AND timestamp_ms IS NOT NULL THEN 'version_1'
            WHEN 'NULL' IN texts OR list_distinct(times) = ['NULL'] THEN 'missing_field'
            ELSE 'wrong_type' END AS outcome
    FROM (SELECT line, {json_object_or_null('line')} AS document FROM visit_records))"""

LINE_OUTCOMES = f"""
    SELECT known.outcome, count(records.outcome) AS line_count
    FROM unnest(['skipped', 'broken', 'version_2', 'version_1', 'missing_field', 'wrong_type']) AS known(outcome)
    LEFT JOIN {_RECORDS} AS records ON known.outcome = records.outcome GROUP BY ALL"""

CLASS_COUNTS = f"""
    SELECT gender_age, count(*) AS row_count, count(uid) AS uid_count, count(timestamp_s) AS timed_count,
        count(DISTINCT uid) AS users
    FROM {_RECORDS} WHERE document IS NOT NULL GROUP BY gender_age"""

HISTORY_SPANS = f"""
    SELECT uid, gender_age, count(*) AS visit_count, min(ms) AS first_ms, first(url ORDER BY ms, url) AS first_url,
        max(ms) AS last_ms, last(url ORDER BY ms, url) AS last_url
    FROM (
        SELECT *, CASE outcome WHEN 'version_2' THEN TRY_CAST(timestamp_s::HUGEINT * 1000 AS BIGINT)
            WHEN 'version_1' THEN timestamp_ms END AS ms
        FROM {_RECORDS})
    WHERE ms IS NOT NULL GROUP BY uid, gender_age"""
