"""Tokenize HTML into block-level tags and text blocks for template inference.

A token's hash includes its ancestor path as well as its own value, so an ``<li>`` in the menu and an ``<li>`` in the
article are distinct tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

OPEN, CLOSE, TEXT = range(3)

# Block-level layout and prose tags. All other tags are treated as inline and do not end a text block.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset figure footer form header hgroup main menu nav search "
    "section table td th".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption legend li ol p pre summary tr ul".split()
)
_BREAK_TAGS = frozenset("body br hr".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies share sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)

# Tags and keywords that mark an element as main content.
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(?P<unread>script|style|title|textarea)(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</(?P=unread)[^>]*+>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)

# End tag patterns for elements whose content is not body text.
_EMBEDDED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "audio button canvas iframe noscript object select svg template video".split()
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Matches auto-generated names such as ``x7ad3``, where any keyword match would be a false positive.
_GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])(?=[^\W_]*?\d[^\W\d_])[^\W_]++")

# Matches numeric character references far outside the Unicode range, which Python may refuse to parse.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with boilerplate (``furniture``) and content flags. Similar elements share a ``label``."""

    tag: str
    label: str
    furniture: bool
    content: bool
    parent: Element | None
    role: int
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class TextBlock:
    """Text between block-level tags. ``place`` is its token index, and ``linked`` is true if it is all link text."""

    text: str
    element: Element
    place: int
    linked: bool


class ParsedPage:
    """An HTML page parsed into ``tokens``, their ``kinds``, ``elements`` and ``blocks``, all in document order.

    Parsing accepts any input and runs in linear time. Unmatched end tags are ignored, and open elements are closed at
    the end of the input.
    """

    def __init__(self, html: str) -> None:
        self.tokens: list[int] = []
        self.kinds: list[int] = []
        self.blocks: list[TextBlock] = []
        self.elements = [Element("", "", False, False, None, 0)]
        self._current = self.elements[0]
        self._open_tags = Counter[str]()
        self._pieces: list[str] = []
        self._in_link = self._has_link = self._has_plain_text = False

        position = 0
        end_tag_patterns = dict(_EMBEDDED_END_TAG_PATTERNS)
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag not in end_tag_patterns:
                self._add_tag(tag, bool(match["end"]), match["attributes"])
            elif not match["end"] and not match["attributes"].endswith("/"):
                if end_match := end_tag_patterns[tag].search(html, position):
                    position = end_match.end()
                else:
                    del end_tag_patterns[tag]
        self._add_text(html[position:])
        self._end_block()
        while self._current.parent:
            self._close()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if not self._in_link and not self._has_plain_text:
            self._has_plain_text = any(map(str.isalnum, self._pieces[-1]))
        self._has_link |= self._in_link

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            if not is_end:
                self._open(tag, attributes)
            elif self._open_tags[tag]:
                self._in_link = False
                while self._close() != tag:
                    pass

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent, (label, *flags) = self._current, _classify_element(tag, attributes)
        ordinal = parent.children[label] = parent.children.get(label, 0) + 1
        # Containers with the same label are distinguished by sibling order; repeated paragraphs and items share a hash.
        path_hash = _hash_token_path(
            parent, f"<{label} {ordinal}" if tag in CONTAINER_TAGS else f"<{label}"
        )
        self._current = Element(tag, label, *flags, parent, path_hash)
        self._open_tags[tag] += 1
        self.elements.append(self._current)
        self._add_token(path_hash, OPEN)

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        self._add_token(~closed.role, CLOSE)
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link_only = self._has_link and not self._has_plain_text
                self.blocks.append(
                    TextBlock(text, self._current, len(self.tokens), is_link_only)
                )
                self._add_token(_hash_token_path(self._current, f">{text}"), TEXT)
            self._pieces, self._has_link, self._has_plain_text = [], False, False

    def _add_token(self, token: int, kind: int) -> None:
        self.tokens.append(token)
        self.kinds.append(kind)


def _hash_token_path(parent: Element, token_text: str) -> int:
    return xxh3_64_intdigest(token_text.encode(), parent.role) >> 1


@lru_cache(2**12)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label, whether it is hidden or marked as boilerplate, and whether it is marked as content.

    The label is the tag plus its CSS classes, with page-specific numbers (as in ``post-17``) removed. Classes such as
    ``has-sidebar`` or ``tag-cookies`` are ignored because they do not describe the element's purpose.
    """
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = re.sub(
        r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*|[-_]\d+\b|\d{4,}",
        "",
        attr_values.get("class", ""),
    )
    names = " ".join([classes, attr_values.get("id", ""), attr_values.get("role", "")])
    words = [
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _GENERATED_NAME_PATTERN.sub("", names)
        )
    ]
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    return (
        " ".join([tag, *classes.split()]),
        is_boilerplate,
        not _CONTENT_KEYWORDS.isdisjoint([tag, *words]),
    )
