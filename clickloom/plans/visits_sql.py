"""DuckDB SQL for the reports on the visit log and the versioned visit table."""

from clickloom.plans.common_sql import (
    floor_div,
    remainder,
    trim_whitespace,
    with_domain,
)

_CLASSIFIED_LINES = rf"""(
    SELECT log_file, fields[3] AS url,
        CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(fields[1] AS BIGINT) END AS uid,
        CASE WHEN regexp_full_match(fields[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(fields[2] AS DOUBLE) * 1000) AS BIGINT) END AS ts_ms,
        CASE WHEN len(fields) <> 3 THEN 'field_count' WHEN fields[1] = '-' THEN 'anonymous'
            WHEN NOT starts_with(url, 'http') THEN 'not_http' WHEN uid IS NULL THEN 'bad_uid'
            WHEN ts_ms IS NULL THEN 'bad_time' ELSE 'valid' END AS outcome
    FROM (SELECT log_file, string_split({trim_whitespace('line')}, chr(9)) AS fields FROM visit_log))"""

_VERSION_RANK = "row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC)"


def _limit_versions(cells: str) -> str:
    return f"(SELECT * FROM {cells} QUALIFY {_VERSION_RANK} <= 4096)"


VALID_VISITS = (
    f"SELECT uid, ts_ms, url FROM {_CLASSIFIED_LINES} WHERE outcome = 'valid'"
)

LINE_OUTCOMES = f"SELECT log_file, outcome, count(*) AS line_count FROM {_CLASSIFIED_LINES} GROUP BY ALL"

SHARD_SIZES = f"""
    SELECT shard::INT AS shard, coalesce(sum(visits), 0)::BIGINT AS visit_count, count(uid) AS users,
        coalesce(max(visits), 0) AS max_user_visits
    FROM range(256) AS shards(shard)
    LEFT JOIN (SELECT uid, count(*) AS visits FROM ({VALID_VISITS}) GROUP BY uid) ON shard = {remainder('uid', 256)}
    GROUP BY ALL"""

DAILY_DOMAIN_TRAFFIC = f"""
    SELECT {floor_div('ts_ms', 86_400_000)} * 86400 AS day_ts, domain, count(*) AS visit_count,
        count(DISTINCT uid) AS users
    FROM {with_domain(f'({VALID_VISITS})')} WHERE domain IS NOT NULL GROUP BY ALL"""

_SAMPLED_LOG_CELLS = f"(SELECT uid, ts_ms, max(url) AS url FROM ({VALID_VISITS}) WHERE {remainder('uid', 256)} = 178 GROUP BY ALL)"

_MERGED = _limit_versions(f"""(
    SELECT uid, ts_ms, coalesce(log.url, visit_store.url) AS url, log.url IS NOT NULL AS logged
    FROM visit_store FULL JOIN {_SAMPLED_LOG_CELLS} AS log USING (uid, ts_ms))""")

LOADED_CELLS = f"SELECT * FROM {_limit_versions(_SAMPLED_LOG_CELLS)}"

MERGED_CELLS = f"SELECT uid, ts_ms, url FROM {_MERGED}"

MERGED_USERS = f"""
    SELECT uid, count(*) AS versions, count(*) FILTER (logged) AS logged_versions, min(ts_ms) AS oldest_ms,
        max(ts_ms) AS newest_ms, arg_max(url, ts_ms) AS newest_url
    FROM {_MERGED} GROUP BY uid"""

VISIBLE_CELLS = _limit_versions("visit_store")

LATEST_CELLS = f"""
    SELECT uid, ts_ms, url, count(*) OVER (PARTITION BY uid) AS versions
    FROM {VISIBLE_CELLS} QUALIFY {_VERSION_RANK} = 1"""

CELLS_AS_OF = f"""
    SELECT uid, ({_VERSION_RANK})::INT AS version_rank, ts_ms, url
    FROM {VISIBLE_CELLS} WHERE ts_ms < 1740009600000 QUALIFY version_rank <= 5"""

CELL_HISTORIES = f"""
    SELECT uid::VARCHAR AS uid, count(*)::INT AS visit_count,
        list({{'timestamp': ts_ms, 'url': url}} ORDER BY ts_ms) AS visits
    FROM {VISIBLE_CELLS} GROUP BY ALL"""

EXPORTED_USERS = " UNION ALL ".join(
    f"""
    SELECT {export_no} AS export_no, uid, count(*) AS cells, min(ts_ms) AS oldest_ms, max(ts_ms) AS newest_ms,
        arg_max(url, ts_ms) AS newest_url, sum(strlen(url))::BIGINT AS url_bytes
    FROM {cells} GROUP BY uid"""
    for export_no, cells in enumerate((VISIBLE_CELLS, _MERGED), start=1)
)
