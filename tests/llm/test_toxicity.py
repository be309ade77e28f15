"""Toxicity model tests. The insults and their misspellings are synthetic test data."""

import random
import zlib
from functools import cache

import pyarrow as pa
import pytest

from starmart.llm.lexicon import NO_MATCH, Lexicon, get_max_edit_distance
from starmart.llm.queries import toxicity_scores
from starmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from starmart.llm.training import sample_training_examples
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    held_out_accuracy,
    with_extra_columns,
)
from tests.support import rows

INSULTS = ["nitwit", "blockhead", "dunce", "tölpel"]
LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1]
    costs.append(edit_distance(a[1:], b[1:]) + (a[0] != b[0]))
    if min(len(a), len(b)) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(costs)


def generate_random_words(rng, n_words):
    return [
        "".join(rng.choices(["ka", "mo", "ri", "su", "pe"], k=3))
        for _ in range(n_words)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(900):
        words = generate_random_words(rng, 30) + ["dance"] * (doc_id % 3 == 0)
        words += rng.sample(INSULTS, rng.randint(1, 3)) if doc_id % 10 == 0 else []
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += ["the dunce saw a rare bystander today"] * 40
    labels = [(n, int(n % 10 == 0 or n >= 900)) for n in range(len(texts))]
    return fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_lexicon_distances_match_reference_edit_distance():
    rng = random.Random(1)
    terms, words = (
        ["".join(rng.choices("abcé", k=rng.randint(1, 10))) for _ in range(n)]
        for n in (40, 1200)
    )
    expected = [
        min(
            (
                d
                for term in terms
                if (d := edit_distance(word, term)) <= get_max_edit_distance(term)
            ),
            default=NO_MATCH,
        )
        for word in words
    ]
    assert Lexicon(terms).distances(pa.array(words)).tolist() == expected
    assert set(expected) == {0, 1, 2, NO_MATCH}


def test_very_long_terms_require_exact_match():
    distances = Lexicon(["a" * 60, "b" * 99]).distances(
        pa.array(["a" * 62, "b" * 99, "b" * 98, "😀"])
    )
    assert distances.tolist() == [2, 0, NO_MATCH, NO_MATCH]


def test_learned_lexicon_is_not_skewed_by_duplicate_documents(model):
    assert model.lexicon.terms == sorted(INSULTS)
    assert model.innocent == ["dance"]


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("What a NITWIT!!", True),
        ("n1tw!t", True),
        ("what a n.i.t.w.i.t.", True),
        ("what a D-U-N-C-3", True),
        ("you nitwiiiiiit, you blooooockhead", True),
        ("what a d\u200bu\u200bn\u00adc\u200be", True),
        ("what a ＤＵＮＣＥ！", True),
        ("what a 𝐝𝐮𝐧𝐜𝐞", True),
        ("Sooooo good, r.s.v.p. a.s.a.p. \u200b", False),
        ('The note read "what a d.u.n.c.e" in red ink', False),
        ("you blokchead, you nitwitt", True),
        ("such a d*nce,tolpel and blockhed", True),
        ('"Fine" he wrote. You dunce, it was not "fine"', True),
        ("I said you are a dunce", True),
        ("Shall we dance? You dance well.", False),
        ('The note read "you nitwit and blockhead" in red ink', False),
        ("The word dunce is very old", False),
    ],
)
def test_flags_obfuscated_insults_but_not_quotations(model, text, is_toxic):
    scores = model.scores(pa.array(['an open "quote', text, 'is closed" here']))
    assert (scores >= 0.5).tolist() == [False, is_toxic, False]


def test_handles_null_empty_long_and_duplicate_documents(spark, model):
    long_text = " ".join(generate_random_words(random.Random(2), 600_000))
    input_rows = [
        (None, "dunce"),
        (1, None),
        (2, ""),
        (3, f"{long_text} dunce"),
        *[(4, "?! 42")] * 2,
    ]
    docs = with_extra_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "score", "label"
    )
    actual = rows(score_toxicity(docs, model).selectExpr("doc_id", "round(score)"))
    assert actual == [(None, 1), (1, 0), (2, 0), (3, 1), (4, 0), (4, 0)]
    assert rows(drop_toxic(docs, model), "doc_id", "score") == [
        (n, "extra") for n in (1, 2, 4, 4)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_falls_back_to_known_terms_without_labels(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    model = fit_toxicity_model(
        documents(spark, []), empty_labels, known_terms=["Dunce"]
    )
    assert model.weights == ToxicityModel(model.lexicon).weights
    assert model.scores(pa.array(["dunce", "fine", ""])).round().tolist() == [1, 0, 0]
    assert model.scores(pa.array([""])) < 0.5


def test_training_sample_is_capped_and_excludes_held_out_rows(spark):
    docs = documents(spark, [None, "text"] * 50)
    label_rows = [(n, label) for n in range(100) for label in (None, 0, n % 2)] + [
        (None, 1)
    ]
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    expected = [(n, n % 2) for n in range(100) if zlib.crc32(str(n).encode()) % 5]
    all_examples = sample_training_examples(docs.union(docs), labels, "toxic", 1000)
    assert rows(all_examples, "doc_id", "label") == expected
    assert sample_training_examples(docs, labels, "toxic", 7).count() == 7


def test_toxicity_query_is_accurate_on_held_out_rows(spark, medium_dir):
    assert (
        held_out_accuracy(toxicity_scores(spark, medium_dir), medium_dir, "toxic")
        >= 0.9
    )
