"""Detect benchmark items in documents, even with changed numbers, names or units, using only Spark expressions.

Both sides are normalized to templates: numbers, names and units become typed placeholders and all other words are
lowercased. "Ann ran 5 km" and "Bob ran 3 miles" both become ``<name> ran <number> <unit>``. Sliding windows over the
templates are joined on their hashes. Aligned matches are merged into a passage, whose slot values must map one-to-one:
the value that replaces Ann must do so throughout, and must not replace any other value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickloom.llm.common.skew import exclude_doc_ids
from clickloom.llm.common.tasks import sanitize_text
from clickloom.operators.joins import Lookup

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# Matches a number with its separators, a run of letters, or a currency, percent or degree sign. Scripts written
# without spaces are tokenized per character.
_TOKEN_PATTERN = r"[0-9]+(?:[.,][0-9]+)*+|[\x{3040}-\x{9FFF}]|[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[$€£¥%°]"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ dollar dollars euro euros cent cents yen % percent ° degree degrees
""".split()

# Common sentence-initial English words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does each every find for from
    given he her his how i if in is it its let many my no of on or our she so some suppose that the their then there
    these they this those to was we were what when where which while who why will with you your
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Each window has ``window`` tokens. A shorter item forms a single window, and items with fewer than
    ``min_item_tokens`` are skipped as too short to indicate contamination. A document is contaminated if its matches
    cover at least ``min_tokens`` tokens of an item, or at least a ``min_coverage`` fraction of them.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.7


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matching item in ``benchmark`` (``item_id``, ``text``).

    ``matched_tokens`` and ``coverage`` measure how much of the item matched. ``changed_slots`` counts the replaced
    numbers, names and units; 0 means an exact copy. Punctuation and whitespace are ignored, and all-lowercase or
    all-uppercase copies are also detected. Null and empty texts never match. Rows that share an ID, including null,
    are matched independently and reported together.

    The benchmark windows are broadcast if their measured size allows it, so that only matches are shuffled.
    """
    benchmark_lookup = Lookup(_build_benchmark_windows(benchmark, rules), "window_hash")
    widths = sorted(
        row.item_width
        for row in benchmark_lookup.rows.select("item_width").distinct().collect()
    )
    doc_windows = _explode_windows(
        _build_templates(docs.select("doc_id", sanitize_text())),
        explode(_int_array_literal(widths)),
    )
    matches = benchmark_lookup.join_to(doc_windows, spread_by=["doc_id", "start"])

    grouped_matches = _merge_window_matches(matches).groupBy(
        "doc_id", "item_id", "item_hash", "item_tokens"
    )
    leaks = grouped_matches.agg(
        size(_collect_union("covered")).alias("matched_tokens"),
        F.max("changed").alias("changed_slots"),
    )
    leaks = leaks.withColumn("coverage", col("matched_tokens") / col("item_tokens"))
    leaks = leaks.filter(
        (col("matched_tokens") >= rules.min_tokens)
        | (col("coverage") >= rules.min_coverage)
    )
    best_match = F.max(struct("coverage", "matched_tokens", "changed_slots")).alias(
        "best"
    )
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the metrics of the worst leak for each input row.

    The worst leak is the item with the highest coverage, with ties broken by smallest ID. Clean documents get a null
    ``item_id`` and zero metrics. If the benchmark is empty, all documents are clean. See ``find_leaks``.
    """
    metrics = struct("item_id", "coverage", "matched_tokens", "changed_slots")
    worst_leak = min_by(metrics, struct(-col("coverage"), "item_id"))
    leaks = find_leaks(docs, benchmark, rules).groupBy(col("doc_id").alias("leaking"))
    leaks = leaks.agg(count("*").alias("n_items"), worst_leak.alias("worst"))
    joined = docs.select("doc_id").join(
        leaks, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "worst.*"
    ).fillna(0, ["n_items", "coverage", "matched_tokens", "changed_slots"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents whose ID has a leak, preserving all columns. Rows with a null ID are kept or dropped together."""
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, rules))


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its hash, its lowercase tokens (``values``) and their ``template``."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        is_capitalized = (token != lowercased) & token.rlike(r"^\p{Lu}.*\p{Ll}")
        return (
            when(token.between("0", ":") | lowercased.isin(NUMBER_WORDS), NUMBER)
            .when(lowercased.isin(UNIT_WORDS), UNIT)
            .when(is_capitalized & ~lowercased.isin(SENTENCE_OPENERS), NAME)
            .otherwise(lowercased)
        )

    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    tokenized = texts.withColumns({"text_hash": xxhash64("text"), "tokens": tokens})
    tokenized = tokenized.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    return tokenized.withColumn(
        "template", zip_with("tokens", "values", normalize_token)
    ).drop("text", "tokens")


def _explode_windows(templates: DataFrame, width: Column) -> DataFrame:
    """Return one row per window, with its one-based ``start``, its hash, and its ``values`` and ``template`` slices."""
    last_start = size("template") - col("width") + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start))
    hashed = templates.withColumn(
        "hashes", transform("template", lambda token: xxhash64(token))
    )
    windows = hashed.withColumn("width", width).withColumn("start", explode(starts))
    sliced_cols = {
        name: F.slice(name, col("start"), col("width"))
        for name in ("values", "template", "hashes")
    }
    return (
        windows.withColumns(sliced_cols)
        .withColumn("window_hash", xxhash64("hashes"))
        .drop("hashes")
    )


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build windows from each item's original and lowercased text, as names are undetectable in single-case copies."""
    items = (
        benchmark.select("item_id", sanitize_text())
        .distinct()
        .withColumn("item_hash", xxhash64("text"))
    )
    templates = _build_templates(
        items.withColumn("text", explode(array("text", lower("text"))))
    )
    eligible_items = templates.withColumn("item_tokens", size("template")).filter(
        col("item_tokens") >= rules.min_item_tokens
    )
    windows = _explode_windows(eligible_items, least("item_tokens", lit(rules.window)))
    prefixed_cols = [
        col(name).alias(f"item_{name}")
        for name in ("start", "width", "values", "template")
    ]
    return windows.select(
        "window_hash", "item_id", "item_hash", "item_tokens", *prefixed_cols
    ).distinct()


def _merge_window_matches(matches: DataFrame) -> DataFrame:
    """Merge matches at the same offset into passages, with ``covered`` item positions and a ``changed`` slot count.

    Exact matches always count. A window with different slot values counts only if the whole passage maps item values
    to document values one-to-one, and at least a quarter of the window is non-placeholder tokens. Otherwise a numeric
    table or a list of names would match far too many templates.
    """
    is_exact_match = col("values") == col("item_values")
    aligned_tokens = arrays_zip("template", "item_values", "values")
    matches = matches.withColumn(
        "slots",
        F.filter(aligned_tokens, lambda token: token["template"].isin(*PLACEHOLDERS)),
    )
    # As a standalone filter, the template comparison would be pushed into the join as an expensive second join key.
    is_variant = (col("template") == col("item_template")) & (
        4 * size("slots") <= 3 * col("width")
    )
    matches = matches.filter(is_exact_match | is_variant)

    token_positions = sequence("item_start", col("item_start") + col("width") - 1)
    offset = col("start") - col("item_start")
    passages = matches.groupBy(
        "doc_id", "text_hash", "item_id", "item_hash", "item_tokens", offset
    ).agg(
        _collect_union(token_positions).alias("matched"),
        _collect_union(when(is_exact_match, token_positions)).alias("copied"),
        _collect_union("slots").alias("slots"),
    )
    num_item_values, num_doc_values = (
        size(array_distinct(col("slots")[field_name]))
        for field_name in ("item_values", "values")
    )
    is_one_to_one = (num_item_values == size("slots")) & (
        num_doc_values == size("slots")
    )
    num_changed = size(
        F.filter("slots", lambda slot: slot["item_values"] != slot["values"])
    )
    covered_positions = when(is_one_to_one, col("matched")).otherwise(col("copied"))
    return passages.withColumns(
        {
            "covered": covered_positions,
            "changed": when(is_one_to_one, num_changed).otherwise(0),
        }
    )


def _collect_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _int_array_literal(values: Sequence[int]) -> Column:
    return array(*map(lit, values)).cast("array<int>")
