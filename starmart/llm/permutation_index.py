"""Approximate maximum inner product search using a permutation index.

Vectors with similar directions rank a set of pivots in a similar order (Amato and Savino, 2008).
Each vector is therefore represented by an ordered list of its nearest pivots, and is added to each
of those pivots' posting lists along with the pivot's position. A query reads the posting lists of
its own nearest pivots, ranks candidates by the Spearman footrule distance between the two
permutations, and reranks the top candidates by exact score.

The index is sharded by vector ID rather than by pivot, so dense clusters of similar vectors do not
skew shard sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from starmart.llm.batches import concat_ranges
from starmart.llm.saving import load_arrays, save_arrays
from starmart.llm.training import bounded_sample
from starmart.llm.vectors import (
    WAVE_BYTES,
    Block,
    VectorBlockTable,
    Hits,
    Tile,
    to_padded_matrix,
    select_top_k_hits,
    truncate_to_common_dimensions,
    select_valid_vectors,
)
from starmart.runtime.scratch import materialized, release

# A pivot with at least this cosine similarity to an earlier one is dropped as redundant.
_MAX_PIVOT_COSINE = 0.95

# Minimum number of candidates to rerank per requested neighbor, even in a small shard.
_MIN_RERANKED = 10

# Double the rerank depth if more than this fraction of the top k come from the lower-ranked half
# of the candidates.
_MAX_LATE_SHARE = 0.15

_SHARD_SCHEMA = "vectors array<double>, file_ends array<long>, members array<int>, positions array<short>"
_QUERY_BLOCK_SCHEMA = "vectors array<double>, nearest array<int>"


@dataclass(frozen=True)
class PermutationIndex:
    """A set of pivots and a table of shards, each holding vectors and their inverted index."""

    pivots: np.ndarray
    prefix: int
    shards: VectorBlockTable

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 2048,
        prefix: int = 96,
        shard_size: int = 4096,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index each row by its `prefix` nearest pivots, chosen from a sample of `n_pivots` rows.

        Zero vectors are excluded, as are rows rejected by `select_valid_vectors`, which also handles
        duplicate IDs. Short vectors are treated as zero-padded. Other columns are ignored.
        """
        if not 1 <= prefix <= n_pivots:
            raise ValueError("the prefix must hold at least one pivot, and at most all")
        with materialized(_filter_nonzero_vectors(embeddings)) as vectors:
            sample = bounded_sample(vectors, "vec_id", n_pivots, seed).toArrow()
            pivots = _choose_pivots(to_padded_matrix(sample["vector"]), n_pivots, seed)
            build_shard = partial(_build_inverted_index, pivots=pivots, prefix=prefix)
            return cls(
                pivots,
                prefix,
                VectorBlockTable.of(vectors, shard_size, build_shard, _SHARD_SCHEMA),
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index to a new directory. Pivots are written last so a partial save cannot load."""
        self.shards.save(f"{path}/shards")
        save_arrays(spark, f"{path}/pivots", pivots=self.pivots, prefix=self.prefix)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load a saved index. The shards remain in storage and are scanned on every search."""
        arrays = load_arrays(spark, f"{path}/pivots")
        shards = VectorBlockTable.load(spark, f"{path}/shards")
        return cls(arrays["pivots"].astype(np.float32), int(arrays["prefix"]), shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.06,
        block_size: int = 1024,
        wave_bytes: int = WAVE_BYTES,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbors of each query.

        Returns `query_id`, `rank` (from 1), `vec_id` and `score`. `score` is the exact inner product
        in double precision, with ties broken by the smaller ID. A query never matches its own ID,
        and matches all other vectors if there are fewer than `k`. Queries are filtered the same way
        as indexed rows. The result is empty if there are no queries or no indexed rows.

        The top `rerank_share` fraction of each shard is reranked, including ties. The rerank depth
        grows while too many neighbors come from low-ranked candidates, as happens in dense clusters.
        A `rerank_share` of 1 makes the search exhaustive.
        """
        build_block = partial(
            _build_query_block, pivots=self.pivots, prefix=self.prefix
        )
        with materialized(_filter_nonzero_vectors(queries)) as vectors:
            query_blocks = VectorBlockTable.of(
                vectors, block_size, build_block, _QUERY_BLOCK_SCHEMA
            )
        search_fn = partial(_search_tiles, k=k, rerank_share=rerank_share)
        neighbors = self.shards.search(query_blocks, search_fn, "double", k, wave_bytes)
        release(query_blocks.rows)
        return neighbors

    def recall(self, queries: DataFrame, k: int, rerank_share: float = 0.06) -> float:
        """Return recall@k of `search` against brute force, or 1 if there are no true neighbors."""
        exact, approximate = (
            self.search(queries, k, share) for share in (1.0, rerank_share)
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        n_found, n_true = joined.agg(F.count(approximate["rank"]), F.count("*")).first()
        return n_found / n_true if n_true else 1.0


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    values = col("embedding").cast("array<double>")
    return select_valid_vectors(
        embeddings.filter(exists(values, lambda value: value != 0))
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _choose_pivots(sample: np.ndarray, n_pivots: int, seed: int) -> np.ndarray:
    """Drop near-duplicate directions from the sample and pad to `n_pivots` with random ones."""
    sample = _normalize_vectors(sample)
    distinct = sample[
        np.triu(sample @ sample.T, 1).max(axis=0, initial=0) < _MAX_PIVOT_COSINE
    ]
    random_pivots = np.random.default_rng(seed).normal(
        size=(n_pivots - len(distinct), sample.shape[1])
    )
    return np.vstack([distinct, _normalize_vectors(random_pivots)])


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots by cosine similarity, nearest first."""
    unit_vectors, pivots = truncate_to_common_dimensions(
        _normalize_vectors(vectors), pivots
    )
    permutations = []
    for batch in np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 512)):
        distances = -batch @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        sort_order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        permutations.append(np.take_along_axis(nearest, sort_order, axis=1))
    return np.concatenate(permutations).astype(np.int32)


def _build_query_block(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> Block:
    return {
        "vectors": vectors,
        "nearest": _find_nearest_pivots(vectors, pivots, prefix),
    }


def _build_inverted_index(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> Block:
    """Build concatenated posting lists, one per pivot, of vector indices and pivot positions."""
    nearest = _find_nearest_pivots(vectors, pivots, prefix).ravel()
    vector_indices, positions = np.divmod(np.argsort(nearest, kind="stable"), prefix)
    return {
        "vectors": vectors,
        "file_ends": np.cumsum(np.bincount(nearest, minlength=len(pivots))),
        "members": vector_indices.astype(np.int32),
        "positions": positions.astype(np.int16),
    }


def footrule_distances(shard: Block, query_pivots: np.ndarray) -> np.ndarray:
    """Return the Spearman footrule distance from `query_pivots` to each vector's pivot prefix.

    A pivot missing from a prefix is assigned the position just past its end. Disjoint prefixes of
    length `n` have distance `n * (n + 1)`, and each shared pivot reduces that by `2 * (n - p)`,
    where `p` is the larger of its two zero-based positions.
    """
    prefix = len(query_pivots)
    ends = shard["file_ends"]
    starts = np.where(query_pivots > 0, ends[query_pivots - 1], 0)
    sizes = ends[query_pivots] - starts
    postings = concat_ranges(starts, sizes)
    query_positions = np.repeat(np.arange(prefix, dtype=np.int16), sizes)
    overlap_weights = prefix - np.maximum(shard["positions"][postings], query_positions)
    overlap = np.bincount(
        shard["members"][postings], overlap_weights, len(shard["members"]) // prefix
    )
    return prefix * (prefix + 1) - 2 * overlap


def _search_tiles(
    tiles: Iterable[Tile], k: int, rerank_share: float
) -> Iterator[list[Hits]]:
    return (
        list(_search_shard(shard, queries, k, rerank_share)) for shard, queries in tiles
    )


def _search_shard(
    shard: Block, queries: Block, k: int, rerank_share: float
) -> Iterator[Hits]:
    ids, n_queries = shard["ids"], len(queries["ids"])
    vectors, query_vectors = truncate_to_common_dimensions(
        shard["vectors"].reshape(len(ids), -1),
        queries["vectors"].reshape(n_queries, -1),
    )
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    initial_depth = max(math.ceil(rerank_share * len(ids)), _MIN_RERANKED * k)
    permutations = queries["nearest"].reshape(n_queries, -1)
    for query_id, query, nearest in zip(queries["ids"], query_vectors, permutations):
        similarity = 1 - footrule_distances(shard, nearest) / (
            len(nearest) * (len(nearest) + 1)
        )
        # Cosine grows roughly as the cube root of this similarity; inner product also scales with norm.
        approx_scores = np.cbrt(similarity) * norms
        for n_doublings in count():
            depth = min(initial_depth << n_doublings, len(ids))
            is_candidate = approx_scores >= np.partition(approx_scores, -depth)[-depth]
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            _, top_k, scores = select_top_k_hits(
                query_id, candidates, (vectors[candidates] * query).sum(axis=1), k
            )
            approx_ranks = (approx_scores[candidates] > approx_scores[top_k, None]).sum(
                axis=1
            )
            if (
                depth == len(ids)
                or (approx_ranks > depth / 2).sum() <= _MAX_LATE_SHARE * k
            ):
                break
        yield query_id, ids[top_k], scores
