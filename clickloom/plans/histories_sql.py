"""DuckDB reference queries for the browsing history and domain reports."""

from clickloom.plans.common_sql import (
    to_utc_date,
    floor_div,
    json_field,
    json_object_or_null,
    to_epoch_seconds,
    with_domain,
)

_HISTORIES_CTE = "histories AS MATERIALIZED (SELECT *, row_number() OVER () AS history FROM labelled_visits)"
_EXPLODED_VISITS = """(
    SELECT history, uid, gender_age, visit_no, visit.timestamp AS timestamp_ms, visit.url AS url
    FROM (SELECT *, unnest(visits) AS visit, (generate_subscripts(visits, 1) - 1)::INT AS visit_no FROM histories))"""
_VISITS_CTE = f"{_HISTORIES_CTE}, each_visit AS {with_domain(_EXPLODED_VISITS)}"

_EXPLODED_MESSAGE_URLS = """(
    SELECT msg_partition, msg_offset, unnest(json_extract_string(sent, '$[*].url')) AS url FROM messages)"""
_MESSAGES_CTE = f"""
    messages AS MATERIALIZED (
        SELECT msg_partition, msg_offset, arrived_at, {json_field('document', 'uid')} AS uid,
            CASE WHEN json_type(document, '$.visits') = 'ARRAY' THEN json_extract(document, '$.visits') END AS sent
        FROM (SELECT *, {json_object_or_null('payload')} AS document FROM visit_topic)),
    sent_visits AS (
        SELECT * EXCLUDE (sent), coalesce(json_array_length(sent), 0)::INT AS list_length
        FROM messages LEFT JOIN {with_domain(_EXPLODED_MESSAGE_URLS)} USING (msg_partition, msg_offset))"""

URL_DOMAINS = f"""
    WITH {_VISITS_CTE} SELECT url, domain, count(*) AS visit_count FROM each_visit WHERE url IS NOT NULL GROUP BY ALL"""

DOMAIN_LISTS = f"""
    WITH {_VISITS_CTE}, lists AS (SELECT history, list(domain ORDER BY visit_no) AS found FROM each_visit GROUP BY history)
    SELECT uid, gender_age, CASE WHEN visits IS NOT NULL THEN coalesce(found, []) END AS domains
    FROM histories LEFT JOIN lists USING (history)"""

FLATTENED_VISITS = f"""
    WITH {_HISTORIES_CTE}
    SELECT uid, gender_age, visit_no, timestamp_ms, {floor_div('timestamp_ms', 1000)} AS timestamp_s, url
    FROM {_EXPLODED_VISITS}"""

MERGED_LABELS = "SELECT uid, gender || ':' || age AS gender_age, len(visits)::INT AS visit_count FROM panel_visits"

MESSAGE_DOMAIN_COUNTS = f"""
    WITH {_MESSAGES_CTE}
    SELECT msg_partition, msg_offset, uid, list_length AS visit_count, count(domain)::INT AS domain_visits,
        count(DISTINCT domain)::INT AS distinct_domains
    FROM sent_visits GROUP BY ALL"""

DOMAIN_AUDIENCE = f"""
    WITH {_VISITS_CTE}
    SELECT domain, gender_age, count(*) AS visit_count, count(DISTINCT uid) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY domain) AS visit_share
    FROM each_visit WHERE gender_age IS NOT NULL AND domain IS NOT NULL GROUP BY domain, gender_age"""

RANKED_LABELS = """
    SELECT gender_age, (row_number() OVER (ORDER BY count(*) DESC, gender_age) - 1)::INT AS label_index,
        count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
    FROM labelled_visits WHERE gender_age IS NOT NULL GROUP BY gender_age"""

VOCABULARY = f"""
    WITH {_VISITS_CTE}
    SELECT domain, (row_number() OVER (ORDER BY count(*) DESC, domain) - 1)::INT AS term_index,
        count(*) AS visit_count, count(DISTINCT history) AS history_count
    FROM each_visit WHERE gender_age IS NOT NULL AND domain IS NOT NULL GROUP BY domain QUALIFY term_index < 262144"""

COUNT_VECTORS = f"""
    WITH {_MESSAGES_CTE}
    SELECT msg_partition, msg_offset, term_index, count(*) AS visit_count
    FROM sent_visits JOIN ({VOCABULARY}) USING (domain) GROUP BY ALL"""

DAILY_COVERAGE = f"""
    WITH {_MESSAGES_CTE}
    SELECT {to_utc_date(to_epoch_seconds('arrived_at'))} AS arrival_day, count(DISTINCT (msg_partition, msg_offset)) AS messages,
        count(domain) AS domain_visits, count(term_index) AS known_visits,
        count(DISTINCT domain) FILTER (term_index IS NULL) AS unseen_domains,
        messages - count(DISTINCT (msg_partition, msg_offset)) FILTER (term_index IS NOT NULL) AS blind_messages,
        known_visits / nullif(domain_visits, 0) AS coverage
    FROM sent_visits LEFT JOIN ({VOCABULARY}) USING (domain) GROUP BY arrival_day"""
