"""The low-quality texts are deliberately corrupted test data."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from starmart.llm.networks import TwoLayerNetwork, fit_temperature, sigmoid
from starmart.llm.quality import (
    N_DIMENSIONS,
    N_HASH_BUCKETS,
    WordVectors,
    fit_quality_model,
    score_quality,
)
from starmart.llm.queries import quality_scores
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    held_out_accuracy,
    generate_text,
    with_extra_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = TwoLayerNetwork.fit(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_with_same_context_get_same_vector(spark):
    docs = documents(
        spark, ["warm tea please", "warm coffee please", "big lorry ahead", None] * 3
    )
    vectors = WordVectors.fit(docs)
    tea, coffee, lorry = vectors.pool(pa.array(["tea", "coffee", "lorry"]))[
        :, :N_DIMENSIONS
    ]
    assert tea @ coffee == pytest.approx(1) and tea @ lorry < 0.9
    assert (WordVectors.fit(docs.coalesce(1)).table == vectors.table).all()


def test_pickled_word_vectors_work_without_starmart_installed():
    pool = WordVectors(np.ones((N_HASH_BUCKETS, N_DIMENSIONS), np.float32)).pool
    script = (
        "import pickle, sys, pyarrow; sys.modules['starmart'] = None;"
        "pickle.load(sys.stdin.buffer)(pyarrow.array(['two words']))"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(pool), check=True
    )


def test_detects_corrupted_texts_and_handles_edge_case_rows(spark):
    def generate_corrupted_text(seed):
        text = generate_text(seed, 60, 500)
        return random.Random(seed).choice(
            [text.replace(" ", "### "), f"{text.split()[0]} " * 60]
        )

    texts = [
        generate_corrupted_text(n) if n % 4 == 0 else generate_text(n, 20 + n, 500)
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(400)], LABEL_SCHEMA
    )
    model = fit_quality_model(documents(spark, texts), labels)

    clean_text = generate_text(1000, 80, 500)
    long_text = f"{clean_text} {' '.join([clean_text.replace(' ', '### ')] * 2000)}"
    data = [
        (None, generate_corrupted_text(1001)),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, clean_text),
        (4, clean_text),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(data, DOCUMENT_SCHEMA), "score", "features"
    )
    scored_df = score_quality(docs, model)
    (
        null_id_score,
        null_text_score,
        empty_score,
        long_score,
        clean_score,
        duplicate_score,
    ) = (s for _, s in rows(scored_df, "doc_id", "score"))
    assert scored_df.columns == docs.columns
    assert max(null_id_score, long_score) < 0.3 < clean_score == duplicate_score
    assert 0 <= null_text_score == empty_score <= 1


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.scores(pa.array(["any text", ""])).tolist() == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_rows(spark, medium_dir):
    assert (
        held_out_accuracy(quality_scores(spark, medium_dir), medium_dir, "quality")
        >= 0.9
    )
