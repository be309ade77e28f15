"""Tests for event scraping and review. The HTML pages built here are synthetic."""

import html
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from starmart.functions.dates import MONTH_NAMES
from starmart.plans.events.feed import events_at_place
from starmart.plans.events.review import near_duplicate_events
from starmart.plans.events.scrape import (
    PAGE_CARD_COUNTS,
    InvalidCardError,
    cards_per_page,
    pages_to_event_dimension,
    rejected_event_cards,
    scrape_event_feed,
)
from starmart.sources.card_parser import CARD_CLASSES, parse_cards
from starmart.sources.cards import REJECTED_CARD
from starmart.sources.feed import read_feed
from starmart.sources.store import Store
from starmart.streaming.pages import stream_event_pages
from tests import brute_force
from tests.support import card, query_rows, read_table, make_records, rows

CARD_CLASS_NAMES = " ".join(CARD_CLASSES)


def names(page):
    return [parsed_card["name"] for parsed_card in parse_cards(page)]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("Sol &amp; Mar", "Sol & Mar"),
        ("Festa <b>Junina</b>", "FestaJunina"),
        ("&nbsp; Maré&#32;alta\n", "Maré alta"),
        ("A <!-- note --> B<br> C", "ABC"),
        ("1 < 2", "1 < 2"),
        ("A<script>var x = '<b>';</script>", "A"),
        ("<b>never closed", "never closed"),
        ("stray</em> end", "strayend"),
        ("A<![broken]>B", "AB"),
        ("<span>inner</span> outer", "innerouter"),
        ("", ""),
    ],
)
def test_parser_extracts_field_text(markup, text):
    assert names(card(name=markup)) == [text]


def test_parser_ignores_non_card_markup():
    non_cards = [
        f"<!-- {card()} -->",
        f"<script>x = `{card()}`</script>",
        card().replace(CARD_CLASS_NAMES, f"{CARD_CLASS_NAMES} ad"),
        card().replace("mt20 link", "link mt20"),
        card().replace("<div", "<section", 1),
    ]
    assert parse_cards("".join(non_cards)) == parse_cards(None) == []


def test_parser_tolerates_irregular_and_truncated_markup():
    irregular_card = card().replace(
        f'<div class="{CARD_CLASS_NAMES}"',
        f"<DIV title='a > b' CLASS=' {CARD_CLASS_NAMES}\n'",
    )
    assert names(
        irregular_card + card(name="Cut off").removesuffix("</div></div>")
    ) == ["Feira", "Cut off"]


def test_parser_uses_first_field_match_within_each_card():
    sponsor = '<div class="apoio"><span class="nome">Sponsor</span></div>'
    page = (
        card(name=None) + card().replace("<img", f"{sponsor}<img") + card(name="Next")
    )
    assert names(page) == [None, "Feira", "Next"]
    assert names(card(name=None, category=card(name="Inner"))) == ["Inner", "Inner"]


def validate_card(parsed_card):
    """Return the card's feed values, or its rejection reason if it is invalid."""
    if None in parsed_card.values():
        return "missing_element"
    try:
        day, month, year = re.fullmatch(
            r"(\d\d?)\s+(\w+)\s+(\d\d)", parsed_card["date"]
        ).groups()
        century = 1900 if int(year) > 68 else 2000
        event_date = date(
            century + int(year), MONTH_NAMES.index(month.lower()) + 1, int(day)
        )
    except (AttributeError, ValueError):
        return "bad_date"
    place = [part.strip() for part in parsed_card["place"].split("/")]
    if len(place) != 2:
        return "bad_place"
    return event_date, parsed_card["name"], *place, parsed_card["category"]


def expected_cards(folder):
    valid, rejected = [], []
    for page in read_table(folder, "event_page"):
        for card_no, parsed_card in enumerate(parse_cards(page["html"]), start=1):
            if isinstance(result := validate_card(parsed_card), str):
                rejected.append((page["page_id"], card_no, result))
            else:
                valid.append((page["page_id"], card_no, *result))
    return sorted(valid), sorted(rejected)


def test_parser_matches_regex_reference(medium_dir):
    card_pattern = re.compile(
        r"class=['\"]\s*" + r"\s+".join(CARD_CLASSES) + r"\s*['\"]", re.I
    )
    name_pattern = re.compile(r'class="evento">.*?class="nome">(.*?)</span>', re.S)
    for page in read_table(medium_dir, "event_page"):
        visible_html = re.sub(
            r"<script>.*?</script>|<!--.*?-->", "<br>", page["html"] or "", flags=re.S
        )
        matches = [
            name_pattern.search(part.split("col-xs-12")[0])
            for part in card_pattern.split(visible_html)[1:]
        ]
        expected = [
            match
            and "".join(
                html.unescape(text).strip() for text in re.split("<.*?>", match[1])
            )
            for match in matches
        ]
        assert names(page["html"]) == expected


def test_scrape_writes_feed_quarantine_and_page_report(spark, awkward_dir, tmp_path):
    valid, rejected = expected_cards(awkward_dir)
    assert {reason for *_, reason in rejected} == {
        "missing_element",
        "bad_date",
        "bad_place",
    }
    assert rows(scrape_event_feed(spark, awkward_dir, tmp_path)) == valid
    assert rows(rejected_event_cards(spark, awkward_dir)) == rejected

    output = Store.at(spark, tmp_path)
    assert rows(read_feed(output.folder / "feed").fillna("")) == sorted(
        row[2:] for row in valid
    )
    assert (
        rows(output.quarantine[REJECTED_CARD], "page_id", "card_no", "reason")
        == rejected
    )
    n_cards = Counter(row[0] for row in valid + rejected)
    n_rejected = Counter(row[0] for row in rejected)
    page_counts = sorted(
        (
            p["page_id"],
            p["url"],
            p["html"] is not None,
            n_cards[p["page_id"]],
            n_rejected[p["page_id"]],
        )
        for p in read_table(awkward_dir, "event_page")
    )
    assert (
        rows(output.audit[PAGE_CARD_COUNTS])
        == rows(cards_per_page(spark, awkward_dir))
        == page_counts
    )


def test_strict_scrape_fails_before_writing(spark, make_source, tmp_path):
    source = make_source(
        event_page=make_records("page_id html", (4, card() + card(day="amanhã")))
    )
    with pytest.raises(InvalidCardError, match="card 2 of page 4: bad_date"):
        scrape_event_feed(spark, source, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())


def test_pages_to_event_dimension_is_idempotent(spark, awkward_dir, tmp_path):
    valid, _ = expected_cards(awkward_dir)
    events = {row[2:] for row in valid if 0 < len(row[3]) <= 200 and row[4] and row[5]}
    expected = [
        (event_id, *event[:-1], event[-1] or "Não informado")
        for event_id, event in enumerate(sorted(events, reverse=True), start=1)
    ]
    for _ in range(2):
        assert rows(pages_to_event_dimension(spark, awkward_dir, tmp_path)) == expected


def test_stream_event_pages_deduplicates_events(spark, awkward_dir):
    pages_by_event = defaultdict(list)
    for page_id, _, *event in expected_cards(awkward_dir)[0]:
        pages_by_event[tuple(event)].append(page_id)
    expected = sorted(
        (*event, len(pages), min(pages)) for event, pages in pages_by_event.items()
    )
    assert rows(stream_event_pages(spark, awkward_dir)) == expected


def test_near_duplicate_events_match_brute_force(spark, awkward_dir):
    listings = query_rows(
        awkward_dir,
        """SELECT event_date, city, state, event_name, min(line_no) FROM event_feed
           WHERE event_date <> '' AND city <> '' AND state <> '' AND event_name <> ''
           GROUP BY ALL""",
    )
    expected = brute_force.close_pairs(
        (row[:3], row[4], row[3].lower()) for row in listings
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert rows(near_duplicate_events(spark, awkward_dir)) == expected


def test_events_at_place_filters_by_exact_match(spark, make_source):
    feed = make_records(
        "line_no event_date city state",
        (1, "2025-02-05", "Palmas", "TO"),
        (2, "2025-02-05", "Palmas", "PR"),
        (3, "2025-02-05", "PALMAS", "TO"),
        (4, "2025-02-06", "Palmas", "TO"),
        (5, "2025-02-06", "Palmas", "TO"),
    )
    source = make_source(event_feed=feed)
    assert rows(
        events_at_place(spark, source, "Palmas", "TO", "2025-02-05"), "line_no"
    ) == [(1,)]
    assert rows(events_at_place(spark, source, state="PR"), "line_no") == [(2,)]
