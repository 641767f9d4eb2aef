"""Extract each page's article text from the slots of its host's template."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.llm.common.tasks import (
    Columns,
    sanitize_text,
    make_unique_column_name,
    with_computed_columns,
)
from clickloom.llm.common.urls import url_host
from clickloom.llm.extraction.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    ParsedPage,
)
from clickloom.llm.extraction.templates import (
    Template,
    TemplateRules,
    to_template,
    infer_templates,
    assign_slots,
)
from clickloom.operators.joins import Lookup

# The article search descends into a container holding more than _DOMINANT_SHARE of its parent's slot text, unless
# the parent's direct text accounts for at least _PROSE_SHARE.
_DOMINANT_SHARE, _PROSE_SHARE = 0.5, 0.1

# A captioned div is treated as an embedded widget, unless its direct text is at least this fraction of the article.
_BODY_RATIO_THRESHOLD = 0.4

# Siblings with the same label are repeated records if at least this fraction of them share a caption.
_CAPTION_RATIO_THRESHOLD = 0.75


def extract_articles(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, using templates inferred from ``pages``.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. Null, empty or
    boilerplate-only ``html`` yields an empty string. If the ``url`` has no host, or the host has too few distinct
    pages, the template is empty and the whole page is treated as one slot. Duplicate rows are each processed, and an
    existing ``text`` column is overwritten.

    The templates are broadcast if their measured size allows it, to avoid shuffling the HTML.
    """

    def extract_batch(
        htmls: list[str], hosts: pa.Array, template_array: pa.ListArray
    ) -> Columns:
        row_index_by_host = {
            host: row_index for row_index, host in enumerate(hosts.to_pylist())
        }
        templates_by_host = {
            host: to_template(template_array[row_index])
            for host, row_index in row_index_by_host.items()
        }
        return [
            [
                extract_article_text(ParsedPage(html), templates_by_host[host])
                for html, host in zip(htmls, hosts.to_pylist())
            ]
        ]

    host_col = make_unique_column_name(pages, "host")
    template_col = make_unique_column_name(pages, "template")
    template_lookup = Lookup(
        infer_templates(pages, rules).toDF(host_col, template_col), host_col
    )
    pages_with_templates = template_lookup.join_to(
        pages.withColumn(host_col, url_host(col("url"))),
        spread_by=["url", "html"],
        how="left",
    )
    input_cols = [sanitize_text("html"), col(host_col), col(template_col)]
    return with_computed_columns(
        pages_with_templates, input_cols, extract_batch, "text string"
    ).drop(host_col, template_col)


def extract_article_text(page: ParsedPage, template: Template) -> str:
    """Extract the article text from a page's template slots.

    Excludes static template text, as well as slots that are marked as boilerplate, contain only links, or are repeated
    records. The article is the remaining region with the most text across the host's pages, with its title included
    and embedded template widgets removed.
    """
    slots = assign_slots(page.tokens, template)[0]
    static_blocks = [
        block for block in page.blocks if page.tokens[block.place] in template
    ]
    captions = _collect_captions(static_blocks)
    excluded_elements = _with_descendants(
        _find_boilerplate(page.elements)
        | _find_repeated_records(page.elements, captions),
        page.elements,
    )
    content_blocks = [
        block
        for block in page.blocks
        if block.element not in excluded_elements and not _is_menu_entry(block)
    ]
    dynamic_blocks = [
        block for block in content_blocks if page.tokens[block.place] not in template
    ]

    weights = _compute_text_weights(page.elements, dynamic_blocks, slots, template)
    direct_weights = _compute_direct_text_weights(page.elements, weights)
    article_container = _find_article_container(page.elements, weights, direct_weights)
    article_elements = _with_descendants({article_container}, page.elements)
    article_slots = {
        slots[block.place]
        for block in dynamic_blocks
        if block.element in article_elements
    }
    if (
        sum(
            len(block.text)
            for block in static_blocks
            if slots[block.place] in article_slots
        )
        > weights[article_container]
    ):
        # The article's slots hold more static than dynamic text, so the host's pages are revisions of one article.
        return _prepend_title(
            [block for block in content_blocks if block.element in article_elements],
            content_blocks,
        )
    body_elements = _with_ancestors(
        [
            article_container,
            *(
                element
                for element in direct_weights
                if direct_weights[element]
                >= _BODY_RATIO_THRESHOLD * weights[article_container]
            ),
        ]
    )
    widgets = {
        element
        for element in captions
        if element.tag == "div" and element not in body_elements
    }
    article_elements -= _with_descendants(widgets, page.elements)
    return _prepend_title(
        [block for block in dynamic_blocks if block.element in article_elements],
        dynamic_blocks,
    )


def _prepend_title(
    article_blocks: Sequence[TextBlock], candidates: Sequence[TextBlock]
) -> str:
    """Join the article's blocks into text, prepending the nearest preceding ``h1`` if the article has none."""
    if article_blocks and all(block.element.tag != "h1" for block in article_blocks):
        title_blocks = [
            block
            for block in candidates
            if block.element.tag == "h1" and block.place < article_blocks[0].place
        ]
        article_blocks = [
            *(
                block
                for block in title_blocks
                if block.element is title_blocks[-1].element
            ),
            *article_blocks,
        ]
    return "\n".join(block.text for block in article_blocks)


def _collect_captions(static_blocks: Sequence[TextBlock]) -> dict[Element, set[str]]:
    """Group static template text, such as "Advertisement" or "Reply", by its enclosing ``div`` or ``section``."""
    captions = defaultdict(set)
    for block in static_blocks:
        container = (
            block.element
            if block.element.tag in CONTAINER_TAGS
            else block.element.parent
        )
        if container and container.tag in ("div", "section"):
            captions[container].add(block.text)
    return captions


def _find_repeated_records(
    elements: Sequence[Element], captions: Mapping[Element, set[str]]
) -> set[Element]:
    """Find siblings with the same label that mostly share a caption, such as reader comments and teasers."""
    caption_counts = Counter(
        (container.parent, container.label, text)
        for container, texts in captions.items()
        for text in texts
    )
    record_groups = {
        (parent, label)
        for (parent, label, _), count in caption_counts.items()
        if count >= max(2, _CAPTION_RATIO_THRESHOLD * parent.children[label])
    }
    return (
        {
            element
            for element in elements
            if (element.parent, element.label) in record_groups
        }
        if record_groups
        else set()
    )


def _is_menu_entry(block: TextBlock) -> bool:
    return (
        block.linked
        and block.element.tag != "p"
        and block.element.tag not in HEADING_TAGS
    )


def _find_boilerplate(elements: Sequence[Element]) -> set[Element]:
    """Find elements marked as boilerplate, except those that wrap the main content or its title."""
    content_elements = _with_descendants(
        {element for element in elements if element.content}, elements
    )
    title = next(
        (
            element
            for element in elements
            if element.tag == "h1" and element in content_elements
        ),
        None,
    )
    main = next((element for element in elements if element.tag == "main"), None)
    return {element for element in elements if element.furniture} - _with_ancestors(
        [title, main]
    )


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _with_descendants(
    selected: set[Element], elements: Sequence[Element]
) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _compute_text_weights(
    elements: Sequence[Element],
    blocks: Sequence[TextBlock],
    slots: Sequence[int],
    template: Template,
) -> Counter[Element]:
    """Sum the slot text length in each element's subtree, scaling each template slot to the host's mean length."""
    slot_lengths = Counter[int]()
    weights = Counter[Element]()
    for block in blocks:
        slot_lengths[slots[block.place]] += len(block.text)
    for block in blocks:
        slot = slots[block.place]
        mean_length = template[slot].slot_length if slot in template else 0
        weights[block.element] += len(block.text) * (
            mean_length / slot_lengths[slot] or 1
        )
    for element in reversed(elements[1:]):
        weights[element.parent] += weights[element]
    return weights


def _compute_direct_text_weights(
    elements: Sequence[Element], weights: Counter[Element]
) -> Counter[Element]:
    """Return the weight of the root and of each container with nonzero weight, excluding their child containers."""
    direct_weights = Counter({elements[0]: weights[elements[0]]})
    for element in elements:
        if weights[element] and (element.tag in CONTAINER_TAGS or element.tag == "tr"):
            direct_weights[element] += weights[element]
            if element.parent in direct_weights:
                direct_weights[element.parent] -= weights[element]
    return direct_weights


def _find_article_container(
    elements: Sequence[Element],
    weights: Counter[Element],
    direct_weights: Counter[Element],
) -> Element:
    """Find the article's container by descending from the page root.

    Prefers the subtree with an ``article`` or ``main`` element, then the one with both the title and the largest direct
    text weight, then the one with most of the weight. Stops before splitting a group of similar siblings.
    """
    containers_by_parent = defaultdict(list)
    for container in direct_weights:
        containers_by_parent[container.parent].append(container)
    nonempty_elements = [element for element in elements if weights[element]]
    title = next(
        (element for element in nonempty_elements if element.tag == "h1"), None
    )
    semantic_ancestors = _with_ancestors(
        element for element in nonempty_elements if element.tag in ("article", "main")
    )
    common_ancestors = _with_ancestors([title]) & _with_ancestors(
        [max(direct_weights, key=direct_weights.get)]
    )

    current = elements[0]
    while current.tag != "article" and (children := containers_by_parent.get(current)):
        best_child = max(
            children,
            key=lambda child: (
                child in semantic_ancestors,
                child in common_ancestors,
                weights[child],
            ),
        )
        is_dominant = (
            best_child in common_ancestors
            or weights[best_child] > _DOMINANT_SHARE * weights[current]
        )
        is_standalone = direct_weights[current] < _PROSE_SHARE * weights[
            current
        ] and not _has_similar_siblings(best_child, children, title)
        if sum(child in semantic_ancestors for child in children) != 1 and not (
            is_dominant and is_standalone
        ):
            break
        current = best_child
    return current


def _has_similar_siblings(
    element: Element, siblings: Sequence[Element], title: Element | None
) -> bool:
    """Check whether a sibling has the same label. Generic labels match too easily, so they need a sibling title."""
    is_generic = element.label in ("div", "table", "td", "tr")
    has_sibling_title = title is not None and title.parent is element.parent
    return sum(sibling.label == element.label for sibling in siblings) > 1 and (
        has_sibling_title or not is_generic
    )
