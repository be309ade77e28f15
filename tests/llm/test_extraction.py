"""Text extraction tests. Sites, pages and comments are synthetic; some markup is deliberately malformed."""

import html
import re
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm.extraction import extract_main_text
from starmart.llm.html_blocks import Zone, extract_text_blocks
from starmart.llm.queries import page_texts
from starmart.llm.suffix_arrays import (
    count_pages_sharing_substrings,
    build_suffix_array,
)
from tests.llm.support import generate_text, with_extra_columns
from tests.support import read_table, rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 400])
def test_suffix_array_is_sorted_to_given_depth(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 300)
    suffix_array, matches_previous = build_suffix_array(tokens, depth)
    prefixes = [tokens[start : start + depth].tolist() for start in suffix_array]
    assert sorted(suffix_array) == list(range(300)) and prefixes == sorted(prefixes)
    assert matches_previous.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_shared_substring_counts_match_brute_force():
    tokens = np.random.default_rng(1).integers(0, 3, 500)
    page_ids = np.arange(500) // 50
    windows = [tuple(tokens[start : start + 6]) for start in range(495)]
    pages_by_window = defaultdict(set)
    for window, page_id in zip(windows, page_ids):
        pages_by_window[window].add(page_id)
    expected = [
        max(len(pages_by_window[w]) for w in windows[max(i - 5, 0) : i + 1])
        for i in range(500)
    ]
    assert count_pages_sharing_substrings(tokens, page_ids, 6).tolist() == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a <b>bo</b>ld\n\t&amp;lt; &#233;<br>next<p>1 < 2",
            ["a bold &lt; é", "next", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->y",
            ["y"],
        ),
        ('<a title="a > b" href=x>link</a><img src=/>s', ["links"]),
        (
            "<p>a <span class='ad'>buy <span>now</span>!</span>b<div hidden>c</div>",
            ["a b"],
        ),
        (
            "<nav><ul><li>x<li>y</nav>z<form>q</form><div id=CookieNotice>ok</div>",
            ["z"],
        ),
        (
            '<div class="has-sidebar">kept</div></div></p>too<script>never closed',
            ["kept", "too"],
        ),
        (
            "<header>site</header><article><header>title</header><footer>tags</footer>",
            ["title"],
        ),
        ("x &#" + "9" * 5000 + ";", ["x �"]),
        ("<div><i>" * 20_000 + "deep" + "</b><a b='" * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_text_blocks_from_edge_case_markup(page, expected):
    assert [
        block.text for block in extract_text_blocks(page) if block.zone > Zone.FURNITURE
    ] == expected


def test_extracts_single_page_hosts_using_markup_only(spark):
    cases = [
        "<form id=page><div>search<article>story<form>vote</form></article></div></form>",
        "<form><div class=comments><article>reply</article></div></form><p>story",
        "<article class='post comments-open'>story<div class=comments>reply</div>",
        "<div>welcome</div><div ROLE='main'>story</div><main hidden>draft</main>",
        '<p>sto<b style="color: red; DISPLAY: none">x</b>ry<p style=visibility:hidden>y',
    ]
    data = [(n, f"//site{n}.example", page) for n, page in enumerate(cases)]
    actual = rows(
        extract_main_text(spark.createDataFrame(data, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == [(n, "story") for n in range(len(cases))]


@pytest.mark.parametrize("part_pages", [15, 400])
def test_detects_unlabelled_boilerplate_from_repeated_text(spark, part_pages):
    def make_article(n):
        shared = [generate_text("quote", 30)] if n % 4 == 0 else []
        return [generate_text(n, 5), generate_text(n + 0.5, 60), *shared]

    def make_page(n):
        menu = "".join(
            f"<li><a href=/>{word}</a>" for word in generate_text("menu", 6).split()
        )
        body = "".join(f"<p>{text}</p>" for text in make_article(n % 110))
        rotating_ad = generate_text(f"offer {n % 60}", 12)
        imprint = generate_text("imprint", 15)
        return f"<ul>{menu}</ul><div class=x>{rotating_ad}</div><div class=y>{body}<p>{imprint}</div>"

    data = [
        (n, f"https://{'www.' * (n % 2)}hot.example/{n}", make_page(n))
        for n in range(120)
    ]
    data.append((120, "http://other.example/", f"<p>{generate_text('imprint', 15)}"))
    actual = extract_main_text(
        spark.createDataFrame(data, PAGE_SCHEMA), part_pages=part_pages
    )
    expected = ["\n".join(make_article(n % 110)) for n in range(120)] + [
        generate_text("imprint", 15)
    ]
    assert rows(actual, "page_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("part_pages", [1, 7, 400])
def test_removes_teasers_regardless_of_host_partitioning(spark, part_pages):
    def make_story(n):
        return generate_text(n % 40, 80)

    def make_teaser(n):
        """Build a teaser quoting the next story. On page 0 the quote is only half of the block."""
        return " ".join(
            [*make_story(n + 1).split()[3:15], generate_text(n + 0.5, 11 if n else 12)]
        )

    data = [
        (n, "//hot.example", f"<p>{make_story(n)}<div>{make_teaser(n)}</div>")
        for n in range(40)
    ]
    actual = extract_main_text(
        spark.createDataFrame(data * 2, PAGE_SCHEMA), part_pages=part_pages
    )
    expected = [
        (0, f"{make_story(0)}\n{make_teaser(0)}"),
        *((n, make_story(n)) for n in range(1, 40)),
    ]
    assert rows(actual, "page_id", "text") == sorted(expected * 2)


@pytest.mark.parametrize("part_pages", [1, 7, 400])
def test_repeat_detection_uses_labelled_text_regardless_of_host_partitioning(
    spark, part_pages
):
    def make_mixed_page(n):
        """Unlabelled pages quote the article, main and boilerplate elements of the other pages."""
        story = generate_text(n, 80)
        if n >= 21:
            teaser = " ".join(generate_text(n - 21, 80).split()[3:20])
            return f"<p>{story}<div>{teaser}</div>", story
        tag = ("article", "main", "aside")[n % 3]
        unique_text = generate_text(n + 0.5, 40)
        return f"<{tag}>{story}</{tag}><p>{unique_text}", (
            unique_text if tag == "aside" else story
        )

    def make_notice_page(n):
        """Both notices vary by page. Only the first appears on 80% of the pages."""
        removed = [f"{generate_text('notice', 12)} {n}"] * (n < 32)
        retained = [
            generate_text(n, 40),
            *[f"{generate_text('appeal', 12)} {n}"] * (n < 31),
        ]
        return f"<article><p>{'<p>'.join(removed + retained)}</article>", "\n".join(
            retained
        )

    def make_short_block_page(n):
        """Only two pages share a long substring around the short block."""
        story = f"{generate_text(max(n, 1), 8)} {generate_text(n + 0.5, 40)}"
        return f"<article><p>Listen now<p>{story}</article>", story

    pages_by_host = {
        "mixed": map(make_mixed_page, range(42)),
        "notices": map(make_notice_page, range(40)),
        "copies": map(make_notice_page, [*range(40), *list(range(32, 40)) * 20]),
        "short": map(make_short_block_page, range(20)),
    }
    data = [
        (n, f"//{host}.example", page, text)
        for host, pages in pages_by_host.items()
        for n, (page, text) in enumerate(pages)
    ]
    pages = spark.createDataFrame(data, f"{PAGE_SCHEMA}, text string")
    assert rows(extract_main_text(pages, part_pages=part_pages)) == rows(
        pages.drop("html")
    )


def test_removes_near_duplicate_footer_without_markup_hints(spark):
    def make_page(n):
        footer = (
            f"{generate_text('imprint', 12)} visitor {n} {generate_text('address', 12)}"
        )
        return f"<nav>{generate_text(n, 50)}</nav><div>{footer}</div>"

    pages = spark.createDataFrame(
        [(n, "http://a.example", make_page(n)) for n in range(2)], PAGE_SCHEMA
    )
    actual = rows(extract_main_text(pages, trust_markup=False), "page_id", "text")
    assert actual == [(n, generate_text(n, 50)) for n in range(2)]


def test_removes_comments_and_site_wide_notice_from_article(spark):
    def make_page(n):
        comments = f"<section class=comments><article>{generate_text(n + 0.5, 90)}</article></section>"
        story = f"<article><p>{generate_text(n, 40)}<p>{generate_text('notice', 12)}</article>"
        return f"<div>{generate_text(n + 0.25, 9)}</div>{story}{comments}"

    pages = spark.createDataFrame(
        [(n, "//news.example", make_page(n)) for n in range(10)], PAGE_SCHEMA
    )
    actual = rows(extract_main_text(pages), "page_id", "text")
    assert actual == [(n, generate_text(n, 40)) for n in range(10)]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    short_text = generate_text(2, 20)
    data = [
        (None, None, "plain", "plain"),
        (1, "http://a.example", None, ""),
        (2, "", "", ""),
        (3, "not a url", "<nav>only a menu</nav>", ""),
        (4, "http://b.example", f"<p>{long_text}", long_text),
        *[
            (
                5,
                "http://c.example",
                f"<h1>{short_text}</h1><p>{short_text} x",
                f"{short_text}\n{short_text} x",
            )
        ]
        * 5,
    ]
    pages = spark.createDataFrame(data, f"{PAGE_SCHEMA}, text string")
    actual = extract_main_text(with_extra_columns(pages, "host", "part"))
    assert rows(actual) == [(page_id, url, text) for page_id, url, _, text in data]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_returns_article_text(spark, medium_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_table(medium_dir, "pages")))
    assert rows(page_texts(spark, medium_dir)) == expected
