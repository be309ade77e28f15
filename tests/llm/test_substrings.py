import random

import pytest

from starmart.llm.queries import substring_dedup
from starmart.llm.substrings import find_duplicate_spans, remove_duplicate_spans
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    documents,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import rows


def deduplicate_by_brute_force(texts, window_size):
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen.update(windows)
    return deduplicated


def generate_overlapping_texts(seed, vocabulary):
    """Generate texts that mix random words with spans copied from previously generated texts."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 60, vocabulary).split()]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            source_words = rng.choice(texts)
            start = rng.randrange(len(source_words) + 1)
            words += source_words[start : start + rng.randrange(30)]
            words += generate_text(rng.random(), rng.randrange(12), vocabulary).split()
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "vocabulary, min_words, anchor_words, crowd_size",
    [(5000, 13, 5, 1024), (2, 13, 5, 40), (30, 6, 2, 0)],
)
def test_span_removal_matches_brute_force(
    spark, configure, many_partitions, vocabulary, min_words, anchor_words, crowd_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    texts = generate_overlapping_texts(vocabulary, vocabulary)
    result_df = remove_duplicate_spans(
        documents(spark, texts), min_words, anchor_words, crowd_size
    )
    actual = rows(result_df, "doc_id", "text", "n_removed")
    expected = deduplicate_by_brute_force(texts, min_words)
    assert [split_words(text) for _, text, _ in actual] == expected
    assert [n for _, _, n in actual] == [
        len(text.split()) - len(words) for text, words in zip(texts, expected)
    ]
    assert sum(n for _, _, n in actual) > 500


def test_duplicate_spans_are_maximal_and_reference_earliest_source(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 12)
    texts = [
        f"{short_passage} x {passage}",
        passage,
        f"a b {passage} c {short_passage} d",
    ]
    spans_by_doc = dict(
        find_duplicate_spans(documents(spark, texts))
        .select("doc_id", "repeats")
        .collect()
    )
    assert spans_by_doc == {1: [(0, 60, 0)], 2: [(2, 62, 0)]}


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 20)
    other_passage = generate_text(2, 20)
    long_text = generate_text(3, 200_000)
    data = [
        (None, other_passage, other_passage),
        (None, passage, passage),
        (1, f"{passage} {passage}", f"{passage} {passage}"),
        (1, passage, passage),
        (2, None, None),
        (3, "", ""),
        (4, " \t\n", " \t\n"),
        (5, f"ü ü\n\n{passage}  end\n", "ü ü\n\nend\n"),
        (5, f"ü ü\n\n{passage}  end\n", "ü ü\n\nend\n"),
        (5, f"{other_passage} {passage}", f"{other_passage} "),
        (6, long_text, long_text),
        (7, f"{long_text} tail", "tail"),
        (8, "again " * 3000, "again " * 3000),
        (9, "again " * 13, ""),
    ]
    docs = spark.createDataFrame(data, f"{DOCUMENT_SCHEMA}, expected string")
    docs = with_extra_columns(docs, "row", "variant", "start", "N_REMOVED", "repeats")
    result_df = remove_duplicate_spans(docs)
    assert [name.lower() for name in result_df.columns] == [
        name.lower() for name in docs.columns
    ]
    actual = result_df.collect()
    assert len(actual) == len(data)
    assert all(
        row.text == row.expected and row.start == row["a.b"] == "extra"
        for row in actual
    )
    assert sum(row.n_removed for row in actual) == 3 * 20 + 200_000 + 13


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_duplicate_spans(documents(spark, []), min_words=4, anchor_words=5)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(spark, substring_dedup, medium_dir)
