"""The insults in these texts are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from starmart.llm.lexicon import Lexicon
from starmart.llm.permutation_index import PermutationIndex
from starmart.llm.quality import QualityModel, fit_quality_model
from starmart.llm.toxicity import ToxicityModel
from tests.llm.support import documents, generate_text
from tests.support import rows


@pytest.mark.parametrize(
    "model",
    [
        ToxicityModel(
            Lexicon(["dunce", "tölpel"]), ["tölpel"], ["nitw"], ["dance"], range(-4, 5)
        ),
        ToxicityModel(Lexicon([])),
    ],
    ids=["full", "empty"],
)
def test_toxicity_model_round_trip_preserves_scores_and_rejects_overwrite(
    spark, tmp_path, model
):
    texts = pa.array(["you dunce", "a dunse", "Tölpel", "nitwits", "dance", ""])
    path = str(tmp_path / "model")
    model.save(spark, path)
    assert (
        ToxicityModel.load(spark, path).scores(texts).tolist()
        == model.scores(texts).tolist()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    texts = [generate_text(n, 40, vocabulary=500 if n % 2 else 5) for n in range(60)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(60)], "doc_id long, quality int"
    )
    model = fit_quality_model(documents(spark, texts), labels)
    path = str(tmp_path / "model")
    model.save(spark, path)
    scores = QualityModel.load(spark, path).scores(pa.array(texts))
    assert scores.tolist() == model.scores(pa.array(texts)).tolist()


@pytest.mark.parametrize("n_stored", [0, 900])
def test_index_round_trip_preserves_search_results(spark, tmp_path, n_stored):
    vectors = list(enumerate(np.random.default_rng(1).normal(size=(900, 8)).tolist()))
    embeddings = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    queries = embeddings.filter("vec_id % 30 = 0")
    path = str(tmp_path / "index")
    index = PermutationIndex.build(
        embeddings.filter(f"vec_id < {n_stored}"), 64, 8, shard_size=300
    )
    index.save(spark, path)
    actual = rows(PermutationIndex.load(spark, path).search(queries, 5))
    assert actual == rows(index.search(queries, 5))
    assert len(actual) == n_stored // 6
