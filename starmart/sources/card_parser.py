"""Parses event cards from an HTML page. Real pages are not valid XML, so Spark's XPath fails."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

# Site-specific selectors: the CSS classes of a card's div, and the tag and classes of each field.
# The name selector only matches inside a div of class `evento`.
CARD_CLASSES = "col-xs-12 col-sm-12 col-md-6 col-lg-4 mt20 link".split()
NAME_BOX_CLASS = "evento"
FIELD_SELECTORS = {
    "date": ("span", {"final"}),
    "name": ("span", {"nome"}),
    "place": ("span", {"localizacao", "mt"}),
    "category": ("div", {"categoria"}),
}

# HTML elements that never have content, and those whose content is not text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = {"script", "style"}


def parse_cards(html: str | None) -> list[dict[str, str | None]]:
    """Return each card's field values in document order. Fields with no element are `None`."""
    parser = _CardParser()
    parser.feed(html or "")
    parser.close()
    return parser.cards


class _Element:
    def __init__(self, tag: str, first_text_index: int, in_name_box: bool):
        self.tag = tag
        self.first_text = first_text_index
        self.in_name_box = in_name_box
        self.card: dict | None = None
        self.fills: list[tuple[dict, str]] = []


class _CardParser(HTMLParser):
    """A single-pass parser that keeps only the stack of open elements and the page's text nodes."""

    def __init__(self):
        super().__init__()
        self.cards: list[dict] = []
        self._open = [_Element("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._waiting: dict[str, list[dict]] = {field: [] for field in FIELD_SELECTORS}
        self._texts: list[str] = []
        self._pieces: list[str] = []

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if tag in VOID_TAGS:
            return
        classes = (dict(attrs).get("class") or "").split()
        in_name_box = self._open[-1].in_name_box or (
            tag == "div" and NAME_BOX_CLASS in classes
        )
        element = _Element(tag, len(self._texts), in_name_box)
        for field, (field_tag, field_classes) in FIELD_SELECTORS.items():
            if (
                tag == field_tag
                and field_classes.issubset(classes)
                and (in_name_box or field != "name")
            ):
                element.fills += [(card, field) for card in self._waiting[field]]
                self._waiting[field].clear()
        if tag == "div" and classes == CARD_CLASSES:
            element.card = dict.fromkeys(FIELD_SELECTORS)
            self.cards.append(element.card)
            for pending_cards in self._waiting.values():
                pending_cards.append(element.card)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        self._end_text()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data):
        if self._open[-1].tag not in NON_TEXT_TAGS:
            self._pieces.append(data)

    def handle_comment(self, data):
        self._end_text()

    def parse_marked_section(self, i, report=1):
        """Treat `<![...` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_text()
        while len(self._open) > 1:
            self._close_innermost()

    def _end_text(self) -> None:
        if self._pieces:
            self._texts.append("".join(self._pieces).strip())
            self._pieces.clear()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        for card, field in element.fills:
            card[field] = "".join(self._texts[element.first_text :])
        if element.card is not None:
            for pending_cards in self._waiting.values():
                if pending_cards and pending_cards[-1] is element.card:
                    pending_cards.pop()
        return element.tag
