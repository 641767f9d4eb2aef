"""Straightforward DuckDB implementations of the text queries that can be expressed in SQL."""

from clickloom.llm.queries import URL_RULES


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


URL_VERDICTS_SQL = f"""
    WITH rules(domain, prefix, action) AS (VALUES {', '.join(map(str, URL_RULES))}),
    located AS (
        SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(action, 'allow') AS verdict
    FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

SIMILAR_DOCUMENT_GROUPS_SQL = rf"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM texts WHERE len(words) > 0)),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * overlap >= 85 * (a.n_shingles + b.n_shingles - overlap)),
    reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
