import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm.exact_search import branch_and_bound, exact_top_k, prune_query_batch
from starmart.llm.permutation_index import PermutationIndex, footrule_distances
from starmart.llm.queries import approximate_neighbours, exact_neighbours
from starmart.llm.vectors import VectorBlockTable, select_valid_vectors
from tests.llm.support import assert_matches_sql, with_extra_columns
from tests.support import read_table, rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"

INVALID_EMBEDDINGS = [
    (None, [1.0, 1.0]),
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def check_scores_and_compute_recall(result_df, vectors, query_ids, k):
    hits_by_query = defaultdict(list)
    for hit in sorted(result_df.collect()):
        assert hit.score == pytest.approx(
            vectors[hit.query_id] @ vectors[hit.vec_id], rel=1e-12
        )
        hits_by_query[hit.query_id].append((-hit.score, hit.vec_id))
    assert all(
        len(hits) == k and hits == sorted(hits)
        for hits in map(hits_by_query.get, query_ids)
    )
    ground_truth = list(brute_force_top_k(vectors, query_ids, k))
    return np.mean(
        [
            expected_id in {vec_id for _, vec_id in hits_by_query[query_id]}
            for query_id, _, expected_id, _ in ground_truth
        ]
    )


@pytest.mark.parametrize("n_dimensions, n_values", [(20, 2000), (5, 2)])
def test_exact_search_matches_brute_force_across_blocks_and_ties(
    spark, n_dimensions, n_values
):
    vectors = (
        np.random.default_rng(1).integers(-n_values, n_values, (600, n_dimensions))
        / 999
    )
    vectors[::3] = vectors[0]
    embeddings = table(spark, vectors)
    queries = embeddings.filter("vec_id % 10 = 0")
    result_df = exact_top_k(
        embeddings,
        queries,
        7,
        dimensions_per_step=3,
        block_size=150,
        query_block_size=25,
    )
    assert rows(result_df) == list(
        brute_force_top_k(np.floor(1024 * vectors), range(0, 600, 10), 7)
    )


def test_branch_and_bound_prunes_all_but_top_candidates():
    columns = np.array([[9, 8, 1, 0], [0, 3, 1, 2]])
    tail_norms = np.array([np.hypot(*columns), columns[1], np.zeros(4)])
    query = np.array([1, 1])
    query_tail_norms = np.array([2**0.5, 1, 0])
    candidates, scores = branch_and_bound(
        columns, tail_norms, np.arange(4), query, query_tail_norms, k=1, step=1
    )
    assert (candidates.tolist(), scores.tolist()) == ([1], [11])


def test_batch_pruning_stops_early_when_leading_dimensions_dominate():
    scales = np.array([[1000], [1000], [3], [3], [2], [2]])
    columns = np.floor(np.random.default_rng(1).normal(size=(6, 3000)) * scales)
    tail_norms = np.array(
        [np.linalg.norm(columns[start:], axis=0) for start in (0, 2, 4, 6)]
    )
    min_scores = np.full(4, -np.inf)
    pruning_results = prune_query_batch(
        columns, tail_norms, columns[:, :4], tail_norms[:, :4], 5, 2, min_scores
    )
    for query, (n_steps, _, candidates, _) in zip(
        columns.T[:4], pruning_results, strict=True
    ):
        assert n_steps == 1 and len(candidates) < 150
        assert set(np.argsort(query @ columns)[-6:]) <= set(candidates)


@pytest.mark.parametrize("offset", [2**20, 2**29], ids=["doubles", "integers"])
def test_large_scores_do_not_lose_precision(spark, offset):
    vectors = np.random.default_rng(1).integers(-3, 4, (1500, 6))
    vectors[:, 0] = offset
    embeddings = table(spark, vectors.astype(float))
    result_df = exact_top_k(
        embeddings, embeddings.filter("vec_id % 50 = 0"), 4, 1, dimensions_per_step=2
    )
    assert rows(result_df) == list(brute_force_top_k(vectors, range(0, 1500, 50), 4))


def test_score_threshold_from_other_blocks_prunes_lower_scores_and_keeps_ties():
    columns = np.array([[5, 4, 3]])
    query = np.array([2])
    tail_norms = np.array([[5, 4, 3], [0, 0, 0]])
    query_tail_norms = np.array([2, 0])
    candidates, _ = branch_and_bound(
        columns, tail_norms, np.arange(3), query, query_tail_norms, 3, 1, floor=8
    )
    assert candidates.tolist() == [0, 1]


@pytest.mark.parametrize(
    "n_stored, n_queries, wave_bytes",
    [(400, 40, 1500), (40, 400, 1500), (400, 40, 1)],
    ids=["queries sent", "vectors sent", "too large to broadcast"],
)
def test_broadcast_batching_does_not_change_results(
    spark, n_stored, n_queries, wave_bytes
):
    vectors = np.random.default_rng(1).integers(-2, 3, (400, 4))
    all_embeddings = table(spark, vectors.astype(float))
    embeddings, queries = (
        all_embeddings.filter(f"vec_id < {n}") for n in (n_stored, n_queries)
    )
    size_options = {"block_size": 20, "query_block_size": 20, "wave_bytes": wave_bytes}
    expected = []
    for query_id, scores in enumerate(vectors[:n_queries] @ vectors[:n_stored].T):
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert (
        rows(
            exact_top_k(
                embeddings, queries, 5, 1, dimensions_per_step=2, **size_options
            )
        )
        == expected
    )


def test_blocks_use_separate_row_groups_and_join_without_shuffle(spark, capsys):
    vectors = select_valid_vectors(table(spark, np.ones((400, 4))))
    stored_blocks, query_blocks = (
        VectorBlockTable.of(
            df, 20, lambda matrix: {"values": matrix}, "values array<double>"
        )
        for df in (vectors, vectors.filter("vec_id < 80"))
    )
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in stored_blocks.rows.inputFiles()
        )
        == 20
    )
    batches = list(
        stored_blocks.waves(query_blocks, wave_bytes=2 * query_blocks.max_bytes)
    )
    assert [block_pairs.count() for block_pairs in batches] == [40, 40]
    batches[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_exact_search_handles_edge_case_rows(spark):
    data = [
        (0, [1.0, 1.0]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [2.0]),
        (3, [2.0]),
        (3, [5.0, 5.0]),
    ]
    data += [(4, [2.0**40, 1.0, 7.0]), (5, [1e300, 1e300])]
    embeddings = with_extra_columns(
        spark.createDataFrame(data + INVALID_EMBEDDINGS, EMBEDDING_SCHEMA),
        "score",
        "block",
    )
    queries = embeddings.filter("vec_id = 0 OR vec_id > 9")
    assert rows(exact_top_k(embeddings, queries, 10), "rank", "vec_id", "score") == [
        (1, 5, 2**63 - 1),
        (2, 4, 2**60 + 2**20),
        (3, 3, 2**21),
        (4, 1, 0),
        (5, 2, 0),
    ]
    assert exact_top_k(queries, queries, 10).collect() == []
    assert exact_top_k(embeddings.limit(0), queries, 10).collect() == []


def test_exact_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(spark, exact_neighbours, medium_dir)


def test_computes_footrule_distances_from_inverted_index():
    # The two vectors have the pivot permutations (0, 2) and (3, 2).
    shard = {
        "file_ends": np.array([1, 1, 3, 4]),
        "members": np.array([0, 0, 1, 1]),
        "positions": np.array([0, 1, 1, 0]),
    }
    assert footrule_distances(shard, np.array([0, 2])).tolist() == [0, 4]
    assert footrule_distances(shard, np.array([2, 0])).tolist() == [2, 4]
    assert footrule_distances(shard, np.array([1, 0])).tolist() == [4, 6]


def test_index_has_high_recall_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (2000, 24))
    embeddings = table(spark, vectors)
    index = PermutationIndex.build(embeddings, shard_size=2000)
    queries = embeddings.filter("vec_id % 50 = 0")
    result_df = index.search(queries, 10, block_size=50)
    recall = check_scores_and_compute_recall(result_df, vectors, range(0, 6000, 50), 10)
    assert recall >= 0.9
    assert index.recall(queries, 10) == pytest.approx(recall)


def test_index_handles_edge_case_rows(spark):
    data = [(0, [1.0, 1.0]), (1, [0.0, 0.0]), (2, []), (3, [2.0]), (3, [2.0])]
    data += [(4, [0.0, 2.0, 9.0]), (5, [-1e-30, 0.0])]
    embeddings = with_extra_columns(
        spark.createDataFrame(data + INVALID_EMBEDDINGS, EMBEDDING_SCHEMA),
        "rank",
        "vector",
    )
    queries = embeddings.filter("vec_id < 3 OR vec_id > 9")
    result_df = PermutationIndex.build(embeddings).search(queries, 20)
    assert rows(result_df) == [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, -1e-30)]
    assert (
        PermutationIndex.build(embeddings.limit(0)).search(queries, 20).collect() == []
    )


def test_approximate_query_has_high_recall(spark, medium_dir):
    embedding_rows = sorted(
        read_table(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    result_df = approximate_neighbours(spark, medium_dir)
    assert (
        check_scores_and_compute_recall(
            result_df, vectors, range(0, len(vectors), 20), 20
        )
        >= 0.9
    )
