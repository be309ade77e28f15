"""Splits an HTML page into text blocks and classifies each block by its surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple
from zlib import crc32


class Zone(IntEnum):
    """The page region of a block, from boilerplate (`FURNITURE`) up to most likely main text."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class TextBlock(NamedTuple):
    text: str
    zone: Zone
    # Hash of the block's DOM path (enclosing tags and classes): its position in the site template.
    slot: int


_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)

# Each alternative consumes the rest of the page if unterminated, so matching takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_ZONE_HINT_PATTERN = re.compile(r"\b(?:class|id|role|hidden|none)\b", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Modifier classes like "has-sidebar" and "comments-open" describe the page, not a region of it.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments[-_](?:open|closed|enabled|disabled)\b"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _Element(NamedTuple):
    tag: str
    zone: Zone
    slot: int
    # Tag and stack depth of the nearest block-level element: this one or an ancestor.
    block_tag: str
    block_depth: int
    # Whether a <form> is the only boilerplate signal. Some sites wrap the entire page in a form.
    is_in_plain_form: bool = False


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Tracks the stack of open elements and the completed blocks while parsing a page."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", Zone.UNMARKED, 0, "", 0)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.zone or not self._open[current.block_depth].zone:
            self._texts.append(_decode_entities(text))

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                block_element = self._open[self._open[-1].block_depth]
                self.blocks.append(
                    TextBlock(text, block_element.zone, block_element.slot)
                )
            self._texts = []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS or not is_block and attributes.endswith("/"):
            return
        enclosing_tag = self._open[-1].block_tag
        if is_block and (
            enclosing_tag == "p"
            or enclosing_tag == tag
            and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(enclosing_tag)

        parent = self._open[-1]
        keywords = _extract_attribute_keywords(attributes)
        zone = _classify_zone(tag, keywords, parent.zone)
        in_form = (
            parent.is_in_plain_form or tag == "form" and parent.zone == Zone.UNMARKED
        )
        if in_form:
            zone_without_form = _classify_zone(
                "div" if tag == "form" else tag, keywords, Zone.UNMARKED
            )
            in_form = zone_without_form == Zone.UNMARKED
            zone = zone if in_form else zone_without_form
        if is_block:
            slot = crc32(" ".join([tag, *sorted(keywords)]).encode(), parent.slot)
            self._open.append(_Element(tag, zone, slot, tag, len(self._open), in_form))
        else:
            inherited_fields = parent.slot, parent.block_tag, parent.block_depth
            self._open.append(_Element(tag, zone, *inherited_fields, in_form))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its descendants. An inline tag is closed only if it is innermost."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag] and (tag in _BLOCK_TAGS or self._open[-1].tag == tag):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._n_open[closed_tag] -= 1


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in class, id and role, plus `hidden` and `role=main` where they apply."""
    if not attributes or not _ZONE_HINT_PATTERN.search(attributes):
        return set()
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    keywords = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
    keywords.discard("hidden")
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        keywords.add("hidden")
    if values.get("role", "").strip("\"'").lower() == "main":
        keywords.add("role=main")
    return keywords


def _classify_zone(tag: str, keywords: set[str], parent_zone: Zone) -> Zone:
    if tag in ("html", "body"):
        return parent_zone
    if (tag == "main" or "role=main" in keywords) and "hidden" not in keywords:
        return max(parent_zone, Zone.MAIN)
    boilerplate_hints = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    # A header inside an article contains the headline, so it is not boilerplate.
    if (
        not parent_zone
        or "hidden" in keywords
        or boilerplate_hints
        and (parent_zone, boilerplate_hints) != (Zone.ARTICLE, {"header"})
    ):
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent_zone
