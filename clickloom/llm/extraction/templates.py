"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, "ExAlg", 2003).

A token's occurrence vector holds its count in each page of a host. Tokens that a template emits together share the
same vector and form an equivalence class. A class is valid if its tags always appear in the same order and it lies
between two adjacent tags of any enclosing class. The nested valid classes make up the template, and the gaps between
their tags are its slots.

Each vector is represented by the XOR of its per-page hashes. All steps can therefore use partial aggregation, and a
host's pages never need to be in the same partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.common.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from clickloom.llm.common.urls import url_host
from clickloom.llm.extraction.markup import TEXT, ParsedPage
from clickloom.operators.joins import Lookup
from clickloom.sources.workspace import ScratchSpace, checkpoint_df

_SEQUENCE_SCHEMA = (
    "tokens array<long>, kinds array<byte>, lengths array<int>, fingerprint long"
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for including an equivalence class in a template.

    A class must occur in at least ``min_pages`` distinct pages and a ``min_share`` fraction of its host's pages, which
    also bounds the template size. It must contain a tag, since co-occurring text alone may just be a popular quotation.
    It may be out of order in at most a ``max_faults`` fraction of its pages.
    """

    min_pages: int = 5
    min_share: float = 0.1
    max_faults: float = 0.1


class TemplateToken(NamedTuple):
    """A token's ``index`` among the ``size`` tags of its class, and the mean length of the slot that follows it.

    Text tokens have no index: they often appear in paragraphs just like the article's, which form a separate class.
    """

    class_id: int
    index: int | None
    size: int
    slot_length: float


type Template = Mapping[int, TemplateToken]


def infer_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row per ``host`` with an inferred ``template``, a list of the tokens in its valid classes.

    Pages are deduplicated by their longest text block, so that copies of an article do not become part of a template.
    """
    with ScratchSpace() as scratch:
        pages_with_host = pages.select(
            url_host(col("url")).alias("host"), "html"
        ).filter("host != ''")
        parsed = with_computed_columns(
            pages_with_host, [sanitize_text("html")], _tokenize_pages, _SEQUENCE_SCHEMA
        )
        sequence = struct("tokens", "kinds", "lengths")
        deduplicated = parsed.groupBy("host", "fingerprint").agg(
            F.min(sequence).alias("sequence")
        )
        sequences = scratch.table(
            deduplicated.select("host", "fingerprint", "sequence.*"), "sequences"
        )

        classes = scratch.table(_find_equivalence_classes(sequences, rules), "classes")
        candidate_lookup = Lookup(
            _collect_templates_by_host(classes.withColumn("slot_length", lit(0.0))),
            "host",
        )
        sequences_with_templates = candidate_lookup.join_to(
            sequences, spread_by=["fingerprint"]
        )
        token_stats = map_batches(
            sequences_with_templates,
            _evaluate_templates,
            "host string, token long, faults long, filling long",
        )
        token_stats = token_stats.groupBy("host", "token").agg(
            *(F.sum(name).alias(name) for name in ("faults", "filling"))
        )

        evaluated_tokens = classes.join(token_stats, ["host", "token"], "left").fillna(
            0, ["faults", "filling"]
        )
        evaluated_tokens = evaluated_tokens.withColumn(
            "faults", F.max("faults").over(Window.partitionBy("host", "class_id"))
        )
        valid_tokens = evaluated_tokens.filter(
            col("faults") <= rules.max_faults * col("pages")
        )
        return checkpoint_df(
            _collect_templates_by_host(
                valid_tokens.withColumn("slot_length", col("filling") / col("pages"))
            )
        )


def to_template(entries: pa.ListScalar) -> Template:
    """Convert a ``template`` column value to a mapping keyed by token. Null yields an empty mapping."""
    fields = (
        [field.to_pylist() for field in entries.values.flatten()]
        if entries.is_valid
        else []
    )
    return {token: TemplateToken(*values) for token, *values in zip(*fields)}


def assign_slots(
    tokens: Sequence[int], template: Template
) -> tuple[list[int], set[int]]:
    """Return each token's template slot, and the IDs of classes that are out of order or overlap other classes.

    A slot is identified by the preceding tag token of the innermost open class, or by 0 if no class is open.
    """
    slots, invalid_classes = [], set()
    open_tokens: list[int] = []
    for token in tokens:
        slots.append(open_tokens[-1] if open_tokens else 0)
        if (entry := template.get(token)) is None or entry.index is None:
            continue
        if entry.index:
            expected = entry.class_id, entry.index - 1
            depth = len(open_tokens) - 1
            while depth >= 0 and template[open_tokens[depth]][:2] != expected:
                depth -= 1
            if depth < 0:
                invalid_classes.add(entry.class_id)
                continue
            invalid_classes.update(
                template[unclosed].class_id for unclosed in open_tokens[depth + 1 :]
            )
            del open_tokens[depth:]
        if entry.index < entry.size - 1:
            open_tokens.append(token)
    return slots, invalid_classes.union(
        template[unclosed].class_id for unclosed in open_tokens
    )


def _tokenize_pages(htmls: list[str]) -> Columns:
    """Return each page's tokens, token kinds, plain-text token lengths and fingerprint (its longest block's token)."""
    rows = []
    for page in map(ParsedPage, htmls):
        lengths = [0] * len(page.tokens)
        for block in page.blocks:
            lengths[block.place] = 0 if block.linked else len(block.text)
        rows.append(
            (
                page.tokens,
                page.kinds,
                lengths,
                max(zip(lengths, page.tokens), default=(0, 0))[1],
            )
        )
    return list(zip(*rows))


def _find_equivalence_classes(sequences: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per token in a frequent class, with ``class_id``, ``index``, ``size`` and the ``pages`` count."""

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for host, fingerprint, tokens, kinds in zip(*batch.to_pydict().values()):
                first_positions = {
                    token: position
                    for position, token in reversed(list(enumerate(tokens)))
                }
                rows += (
                    (
                        host,
                        fingerprint,
                        token,
                        count,
                        first_positions[token],
                        kinds[first_positions[token]],
                    )
                    for token, count in Counter(tokens).items()
                )
            if rows:
                yield list(zip(*rows))

    schema = "host string, page long, token long, n int, place int, kind byte"
    token_stats = (
        map_batches(sequences.drop("lengths"), count_occurrences, schema)
        .groupBy("host", "token", "kind")
        .agg(
            bit_xor(xxhash64("page", "n")).alias("class_id"),
            F.count("*").alias("pages"),
            F.sum("place").alias("order"),
        )
    )
    page_count_lookup = Lookup(
        sequences.groupBy("host").count().filter(col("count") >= rules.min_pages),
        "host",
    )
    frequent_tokens = page_count_lookup.join_to(
        token_stats.filter(col("pages") >= rules.min_pages), spread_by=["token"]
    )
    class_window = Window.partitionBy("host", "class_id")
    is_tag = col("kind") != TEXT
    class_tokens = frequent_tokens.filter(
        col("pages") >= rules.min_share * col("count")
    ).withColumns(
        {
            "index": when(
                is_tag,
                count_if(is_tag).over(class_window.orderBy("order", "token")) - 1,
            ),
            "size": count_if(is_tag).over(class_window),
        }
    )
    return class_tokens.filter("size > 0").select(
        "host", "token", "class_id", "index", "size", "pages"
    )


def _collect_templates_by_host(template_tokens: DataFrame) -> DataFrame:
    return template_tokens.groupBy("host").agg(
        collect_list(struct("token", *TemplateToken._fields)).alias("template")
    )


def _evaluate_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each token, count the pages where its class is invalid and sum the text length of the slot after it."""
    for batch in batches:
        templates_by_host: dict[str, Template] = {}
        violation_counts, slot_lengths = Counter(), Counter()
        pages = zip(*batch.select(["host", "tokens", "lengths"]).to_pydict().values())
        for row_index, (host, tokens, lengths) in enumerate(pages):
            if host not in templates_by_host:
                templates_by_host[host] = to_template(batch["template"][row_index])
            slots, invalid_classes = assign_slots(tokens, templates_by_host[host])
            violation_counts.update((host, class_id) for class_id in invalid_classes)
            for token, slot, length in zip(tokens, slots, lengths):
                if length and token not in templates_by_host[host]:
                    slot_lengths[host, slot] += length
        rows = [
            (
                host,
                token,
                violation_counts[host, entry.class_id],
                slot_lengths[host, token],
            )
            for host, template in templates_by_host.items()
            for token, entry in template.items()
        ]
        yield list(zip(*rows))
