"""URL allow and block rules, evaluated with Bloom filter cascades instead of joins.

The first filter in a cascade holds the member keys. The second holds the first filter's false positives among the
corpus keys, the third holds the member keys that the second accepts, and so on until a filter has no false positives
(Larisch et al., "CRLite", 2017). For any corpus key, the first filter that rejects it determines membership exactly.
Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    getbit,
    inline,
    left,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.common.tasks import make_unique_column_name
from clickloom.llm.common.urls import ascii_lower, url_host, url_path
from clickloom.sources.workspace import checkpoint_df

# Filters are embedded in the query plan. At about 8 bytes per rule, this limit allows roughly four million rules.
MAX_FILTER_BYTES = 32 * 2**20

# Each filter after the first has a false positive rate of 2 ** -_LATER_PROBES.
_LATER_PROBES = 7


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets ``probes`` bits per key. ``seed`` selects the hash functions."""

    words: Sequence[int]
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, probes: int, seed: int) -> BloomFilter:
        """Build a filter from the ``count`` values in ``key``, with a false positive rate of about ``2 ** -probes``."""
        num_words = math.ceil(count * probes / math.log(2) / 64)
        if 8 * num_words > MAX_FILTER_BYTES:
            raise ValueError(
                f"a filter of {count} keys needs more than {MAX_FILTER_BYTES} bytes; split the rules"
            )
        key_probes = keys.select(
            "key", explode(sequence(lit(1), lit(probes))).alias("probe")
        )
        word_index, bit_index = _probe_position(
            col("key"), col("probe"), seed, num_words
        )
        mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        nonzero_words = (
            key_probes.groupBy(word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
            .to_pydict()
        )
        bits_by_word = dict(zip(nonzero_words["word"], nonzero_words["bits"]))
        return cls(
            [bits_by_word.get(word_index, 0) for word_index in range(num_words)],
            probes,
            seed,
        )

    def accepts(self, key: Column) -> Column:
        """Test whether ``key`` might be in the filter. False positives are possible, false negatives are not."""
        # Use a single string literal to keep the plan small; Spark constant-folds it into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _probe_position(
                key, probe, self.seed, len(self.words)
            )
            return getbit(get(words, word_index), bit_index) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A set membership test that is exact for every key in the universe the cascade was built for."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade from two DataFrames, each with a ``key`` column.

        The first filter is sized to produce fewer false positives than there are member keys. As a result the
        universe is only scanned, never shuffled, and the cascade grows logarithmically with the universe size.
        """
        members = checkpoint_df(members.select("key").distinct())
        included = members
        count = members.count()
        levels = []
        excluded = universe.select("key")
        probes = (
            _LATER_PROBES + (excluded.count() // count).bit_length() if count else 0
        )
        while count:
            levels.append(BloomFilter.of(included, count, probes, seed=len(levels)))
            false_positives = checkpoint_df(
                excluded.filter(levels[-1].accepts(col("key")))
                .distinct()
                .subtract(included)
            )
            included, excluded, count, probes = (
                false_positives,
                included,
                false_positives.count(),
                _LATER_PROBES,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. Each level holds the previous level's false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the best matching ``rule`` and a ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. Its key is its host plus its path, e.g. ``org/about``.
    The longest key takes precedence, with ties broken by the longer host. A rule listed with both actions resolves to
    ``block``. Rules with no host or an unknown action are ignored, and a null path is treated as empty.

    If no rule matches, e.g. for a null URL or one without ``://``, ``rule`` is null and ``verdict`` is ``default``.
    Duplicate pages are evaluated independently, and existing columns with the four output names are overwritten.
    """
    rules = checkpoint_df(_build_keyed_rules(rules))
    rule_shapes = [
        tuple(shape)
        for shape in rules.select("labels", "path_length").distinct().collect()
    ]
    parsed_pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    candidate_keys = _candidate_rule_keys(col("host"), col("path"), sorted(rule_shapes))

    rule_cascade = BloomCascade.of(rules, parsed_pages.select(inline(candidate_keys)))
    block_cascade = BloomCascade.of(rules.filter("blocks"), rules)

    best_rule_col = make_unique_column_name(parsed_pages, "best")
    matching_keys = F.filter(
        candidate_keys, lambda candidate: rule_cascade.contains(candidate["key"])
    )
    # Wrap the lookup in a generator (explode) so that Spark does not inline it into every expression using the rule.
    pages_with_rule = parsed_pages.withColumn(
        best_rule_col, explode(array(array_max(matching_keys)["key"]))
    )
    action = when(block_cascade.contains(col(best_rule_col)), "block").otherwise(
        "allow"
    )
    verdict = when(col(best_rule_col).isNull(), default).otherwise(action)
    return pages_with_rule.withColumns(
        {"rule": col(best_rule_col), "verdict": verdict}
    ).drop(best_rule_col)


def _build_keyed_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and key the rest. Keys are unambiguous, as hosts have no slash and paths start with one."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("action").isin("allow", "block")
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid).select(
        concat(host, path).alias("key"),
        (col("action") == "block").alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )


def _candidate_rule_keys(
    host: Column, path: Column, rule_shapes: Sequence[tuple[int, int]]
) -> Column:
    """Return all rule keys that could match a URL, as structs that sort by precedence.

    Only tries ``rule_shapes``, the (host label count, path length) pairs that occur in the rules.
    """

    def build_candidate(shape: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -shape[0])
        key = concat(host_suffix, left(path, shape[1]))
        return struct(
            length(key).alias("length"),
            length(host_suffix).alias("host_length"),
            key.alias("key"),
        )

    shapes_array = array(*(array(*map(lit, shape)) for shape in rule_shapes)).cast(
        "array<array<int>>"
    )
    return transform(shapes_array, build_candidate)


def _probe_position(
    key: Column, probe: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit index within that word for one probe of a key."""
    position = pmod(xxhash64(lit(seed), probe, key), lit(64 * num_words))
    return shiftright(position, 6).cast("int"), position.bitwiseAND(63).cast("int")
