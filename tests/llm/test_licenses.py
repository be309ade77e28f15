"""The notices and copyright holders in these texts are synthetic test data."""

import random
import re
from itertools import combinations, pairwise

import pytest

from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.llm.licenses import scan_licenses
from starmart.llm.patience import align, longest_increasing_subsequence
from starmart.llm.queries import license_scan
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table, rows

WORD_PATTERN = re.compile("[A-Za-z]+")


def scan(spark, texts, **options):
    results = (
        scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()
    )
    return [row.licenses for row in results]


def names(results):
    return [[match.license for match in matches] for matches in results]


def get_license_text(name):
    return next(template.text for template in TEMPLATES if template.license == name)


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(1)
    for size in range(9):
        values = rng.sample(range(size), size)
        actual = [
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        ]
        subsequences = (seq for n in range(size + 1) for seq in combinations(values, n))
        assert actual == sorted(actual)
        assert len(actual) == max(
            len(seq) for seq in subsequences if list(seq) == sorted(seq)
        )


def test_align_matches_repeated_words_within_gaps():
    text = "x the cat and the big dog y".split()
    template = "the cat and the dog".split()
    assert align(text, template) == [(1, 0), (2, 1), (3, 2), (4, 3), (6, 4)]


def test_align_pairs_equal_words_in_order():
    for seed in range(200):
        text, template = (
            generate_text(seed, 30, 12).split(),
            generate_text(-seed - 1000, 20, 12).split(),
        )
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
        assert len(align(text, text)) == len(text)


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"İß {generate_text(1, 40)}\n{template.text}\n{generate_text(2, 40)}"
        for template in TEMPLATES
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, scan(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == template.text.strip().rstrip(".")


def test_matches_edited_text_but_not_shuffled_or_partial_text(spark):
    words = next(t for t in TEMPLATES if t.license == "BSD-3-Clause").text.split()
    edited = "\n * ".join(words).upper().replace("HOLDER", "Example Widgets Ltd")
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    results = scan(
        spark,
        [
            edited,
            "Distributed under the terms of the GNU General Public Licence v3.0",
            "Available under the MIT licence",
            shuffled,
            " ".join(words[:30]),
            "Licensed under the Apache License, Version 1.1",
            "She studied under the dean of MIT and reserved all her rights",
        ],
    )
    assert names(results) == [["BSD-3-Clause"], ["GPL-3.0"], ["MIT"], [], [], [], []]
    assert 0.95 < results[0][0].coverage < 1


def test_detects_license_despite_any_single_word_edit(spark):
    # The misspellings are synthetic test data.
    spellings = ("sub-license", "sub license", "sublicence")
    cases = [
        ("MIT", get_license_text("MIT").replace("sublicense", spelling))
        for spelling in spellings
    ]
    for (
        name
    ) in "MIT ISC BSD-2-Clause BSD-3-Clause Zlib BSL-1.0 Unlicense MPL-2.0 GPL-3.0".split():
        text = get_license_text(name)
        cases += [
            (name, f"{text[: w.end()]}x{text[w.end() :]}")
            for w in WORD_PATTERN.finditer(text)
        ]
    assert names(scan(spark, [text for _, text in cases])) == [
        [name] for name, _ in cases
    ]


def test_shortened_header_is_not_misclassified_as_similar_license(spark):
    text = """is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; version 3. On
        most systems, the full text of the GNU Lesser General Public License version 3 is on file"""
    ((header, mention),) = scan(spark, [text])
    assert (header.license, mention.license) == ("LGPL-3.0", "LGPL-3.0")
    assert header.start == 0 and text[mention.start : mention.end].endswith(
        "License version 3"
    )


def test_tolerates_any_missing_words_down_to_min_coverage(spark):
    words = "staff may read this document only in our canteen downstairs".split()
    texts = [" ".join(subset) for n in (8, 7) for subset in combinations(words, n)]
    results = scan(
        spark, texts, templates=[LicenseTemplate("House", "", " ".join(words))]
    )
    assert [[match.coverage for match in row] for row in results] == [[0.8]] * 45 + [
        []
    ] * 120


@pytest.mark.parametrize(
    "name, n_words, opening_ends, ending",
    [
        ("MIT", 163, "portions of the Software", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", 112, "appear in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", 184, "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", 214, "written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("Zlib", 130, "wrote the original software", "from any source distribution"),
        (
            "BSL-1.0",
            205,
            "derivative works of the Software",
            "OTHER DEALINGS IN THE SOFTWARE",
        ),
        ("Unlicense", 200, "into the public domain", "unlicense.org"),
    ],
)
def test_coverage_and_span_refer_to_full_license_text(
    spark, name, n_words, opening_ends, ending
):
    full_text = " ".join(get_license_text(name).split())
    prefix = full_text[: full_text.index(opening_ends)] + opening_ends
    filler = f"{generate_text(1, 9)} and {generate_text(2, 9)} any {generate_text(3, 9)} damages"
    texts = [
        f"{full_text} {filler}",
        f"{prefix} {filler}",
        f"{prefix}. {full_text} {full_text}",
    ]
    (full_match,), (prefix_match,), multiple_matches = scan(spark, texts)
    assert (full_match.license, full_match.coverage, full_match.start) == (name, 1.0, 0)
    assert texts[0][: full_match.end].endswith(ending)
    assert (prefix_match.license, prefix_match.start, prefix_match.end) == (
        name,
        0,
        len(prefix),
    )
    assert prefix_match.coverage == len(WORD_PATTERN.findall(prefix)) / n_words
    assert [(match.license, match.coverage) for match in multiple_matches] == [
        (name, coverage) for coverage in (prefix_match.coverage, 1.0, 1.0)
    ]


def test_detects_license_and_version_in_web_and_documentation_notices(spark):
    notices = {
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA-3.0",
        "Photo licensed under Creative Commons Attribution-NoDerivs 2.0 Generic": "CC-BY-ND-2.0",
        "Released under CC BY-NC 2.5.": "CC-BY-NC-2.5",
        "Kim has waived all copyright and related or neighbouring rights to this": "CC0-1.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "under the terms of the GNU Free Documentation License, Version 1.3": "GFDL-1.3",
    }
    assert names(scan(spark, notices)) == [[name] for name in notices.values()]


def test_abbreviated_names_match_only_in_license_grants(spark):
    notices = {
        "Licensed under the GPLv3.": ["GPL-3.0"],
        "Released under the GNU GPL v2": ["GPL-2.0"],
        "licensed under LGPLv2.1": ["LGPL-2.1"],
        "Licensed under AGPL-3.0": ["AGPL-3.0"],
        "Released under Apache 2.0": ["Apache-2.0"],
        "We compared GPLv3 with MPL 2.0 under a tree": [],
    }
    assert names(scan(spark, notices)) == list(notices.values())


def test_finds_all_notices_in_long_text(spark):
    notice = "Released under the MIT License. "
    text = f"All rights reserved. {generate_text(1, 200_000)} {notice * 3}"
    assert names(scan(spark, [text])) == [["all-rights-reserved", "MIT", "MIT", "MIT"]]


def test_custom_templates_must_contain_their_keywords(spark):
    template = LicenseTemplate("House", "canteen", "May be read in the canteen only")
    assert names(
        scan(spark, ["may be read in our canteen only"], templates=[template])
    ) == [["House"]]
    with pytest.raises(ValueError, match="key words"):
        scan(spark, [], templates=[LicenseTemplate("House", "garden", template.text)])


def test_handles_edge_case_rows(spark):
    data = [
        (None, "All rights reserved"),
        (1, None),
        (2, ""),
        *[(3, "ALL RIGHTS RESERVED")] * 2,
    ]
    docs = with_extra_columns(
        spark.createDataFrame(data, DOCUMENT_SCHEMA), "licenses", "coverage"
    )
    result_df = scan_licenses(docs)
    assert result_df.columns == docs.columns
    counts = rows(result_df.selectExpr("doc_id", "size(licenses)"))
    assert counts == [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert scan(spark, []) == []


def test_query_matches_substring_search(spark, medium_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    expected = [
        (
            doc["doc_id"],
            " ".join(name for name, phrase in notices.items() if phrase in doc["text"]),
        )
        for doc in read_table(medium_dir, "documents")
    ]
    assert rows(license_scan(spark, medium_dir), "doc_id", "licenses") == sorted(
        expected
    )
