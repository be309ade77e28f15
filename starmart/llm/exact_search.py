"""Exact top-k integer inner product search, using branch and bound over columnar blocks.

As in BOND (de Vries, Mamoulis, Nes and Kersten, SIGMOD 2002), each block of vectors is stored by
dimension, and scores are accumulated a few dimensions at a time. By the Cauchy-Schwarz inequality,
the rest of a score is at most the product of the query's and the candidate's residual norms.
Candidates that can no longer reach the k-th best score are pruned, and later dimensions are read
only for the compacted candidate set. Each task tracks every query's k-th best score across blocks,
so the pruning threshold tightens as the scan proceeds.

Compaction costs more than it saves while most candidates are still active, so the initial steps
run on a batch of queries at once. Each query then continues with its own remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.vectors import (
    WAVE_BYTES,
    Block,
    VectorBlockTable,
    Hits,
    Tile,
    select_top_k_hits,
    truncate_to_common_dimensions,
    select_valid_vectors,
)
from starmart.runtime.scratch import materialized, release

_MAX_COMPONENT = 2.0**62
_MAX_SCORE = 2**63 - 1

# Bounds are doubles, so widen them by this fraction of the maximum score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Doubles multiply faster than integers, and are exact as long as no score can reach this limit.
_FLOAT64_EXACT_LIMIT = 2.0**52

# Batched scoring stops once the active fraction of a candidate sample drops to the threshold.
_QUERY_BATCH_SIZE = 16
_SAMPLE_SIZE = 512
_COMPACTION_THRESHOLD = 0.15


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1024,
    dimensions_per_step: int = 8,
    block_size: int = 8192,
    query_block_size: int = 1024,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Each component `x` is quantized to `floor(scale * x)`, and the score is the exact inner product.
    Ties go to the smaller id. A query never matches its own id, and matches all other vectors if
    there are fewer than `k`.

    For both inputs, `select_valid_vectors` handles nulls, non-finite components and duplicate ids.
    Zero vectors are included, shorter vectors are treated as zero-padded, and other columns are
    ignored. Components and scores that would overflow a long are clamped. If either input is empty,
    so is the result. The parameters after `scale` affect only performance.
    """
    corpus_blocks = _build_columnar_blocks(embeddings, block_size, scale)
    query_blocks = _build_columnar_blocks(queries, query_block_size, scale)
    search_fn = partial(_search_tiles, k=k, step=dimensions_per_step)
    top_k_df = corpus_blocks.search(query_blocks, search_fn, "long", k, wave_bytes)
    release(corpus_blocks.rows, query_blocks.rows)
    return top_k_df


def _build_columnar_blocks(
    embeddings: DataFrame, size: int, scale: float
) -> VectorBlockTable:
    with materialized(select_valid_vectors(embeddings)) as vectors:
        return VectorBlockTable.of(
            vectors, size, partial(_quantize_block, scale=scale), "columns array<long>"
        )


def _quantize_block(vectors: np.ndarray, scale: float) -> Block:
    limit = _MAX_COMPONENT / scale
    return {
        "columns": np.floor(scale * np.clip(vectors.T, -limit, limit)).astype(np.int64)
    }


def _compute_residual_norms(columns: np.ndarray, step: int) -> np.ndarray:
    """Return a matrix whose row `i` is each vector's L2 norm without its first `i * step` dims."""
    squares = np.add.reduceat(
        columns.astype(float) ** 2, np.arange(0, len(columns), step)
    )
    return np.sqrt(
        np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])])
    )


def _search_tiles(tiles: Iterable[Tile], k: int, step: int) -> Iterator[list[Hits]]:
    top_scores: dict[int, list[int]] = {}
    for corpus_block, query_block in tiles:
        yield list(_search_block(corpus_block, query_block, top_scores, k, step))


def _search_block(
    corpus_block: Block,
    query_block: Block,
    top_scores: dict[int, list[int]],
    k: int,
    step: int,
) -> Iterator[Hits]:
    """Yield the hits that can still enter each query's top k, updating `top_scores` in place."""
    matrices = (
        block["columns"].reshape(-1, len(block["ids"])).T
        for block in (corpus_block, query_block)
    )
    columns, queries = (
        vectors.T for vectors in truncate_to_common_dimensions(*matrices)
    )
    norms = _compute_residual_norms(columns, step)
    query_norms = _compute_residual_norms(queries, step)
    score_dtype = _select_score_dtype(norms.max() * query_norms.max())
    columns, queries = columns.astype(score_dtype), queries.astype(score_dtype)

    prior_scores = [
        top_scores.setdefault(query_id, []) for query_id in query_block["ids"]
    ]
    floors = np.array([_get_pruning_threshold(best, k) for best in prior_scores], float)
    batches = (
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(prior_scores), _QUERY_BATCH_SIZE)
    )
    partial_results = chain.from_iterable(
        prune_query_batch(
            columns,
            norms,
            queries[:, batch],
            query_norms[:, batch],
            k,
            step,
            floors[batch],
        )
        for batch in batches
    )
    for i, (n_steps, floor, candidates, scores) in enumerate(partial_results):
        query_id = query_block["ids"][i]
        candidates = candidates[corpus_block["ids"][candidates] != query_id]
        candidates, scores = branch_and_bound(
            columns,
            norms,
            candidates,
            queries[:, i],
            query_norms[:, i],
            k,
            step,
            floor,
            n_steps,
            scores,
        )
        _, ids, scores = select_top_k_hits(
            query_id, corpus_block["ids"][candidates], scores, k
        )
        scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        top_scores[query_id] = sorted(prior_scores[i] + scores.tolist())[-k:]
        yield query_id, ids, scores


def _select_score_dtype(max_score: float) -> type:
    if max_score < _FLOAT64_EXACT_LIMIT:
        return np.float64
    return np.int64 if max_score < _MAX_SCORE / 2 else object


def _get_pruning_threshold(top_scores: list[int], k: int) -> float:
    """Return the score a candidate must reach. A score clamped to the minimum gives no bound."""
    return (
        top_scores[0]
        if len(top_scores) == k and top_scores[0] > -_MAX_SCORE
        else -np.inf
    )


def prune_query_batch(
    columns: np.ndarray,
    norms: np.ndarray,
    queries: np.ndarray,
    query_norms: np.ndarray,
    k: int,
    step: int,
    floors: np.ndarray,
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Run the initial scoring steps for a batch of queries and prune their candidates.

    For each query, yields the number of steps completed, its floor (pruning threshold), the
    remaining candidates and the partial scores of all candidates.

    A sample of candidates is fully scored first, which can also raise the floors. The sample may
    contain the query itself, so the (k+1)-th best score is used.
    """
    dim_slices = (slice(start, start + step) for start in range(0, len(columns), step))
    sample_scores = np.cumsum(
        [queries[dims].T @ columns[dims, :_SAMPLE_SIZE] for dims in dim_slices], axis=0
    )
    sample_scores = sample_scores.astype(float, copy=False)
    if sample_scores.shape[2] > k:
        floors = np.maximum(floors, np.partition(sample_scores[-1], -k - 1)[:, -k - 1])
    cutoffs = (floors - _ROUNDING_TOLERANCE * norms[0].max() * query_norms[0])[:, None]
    sample_scores += query_norms[1:, :, None] * norms[1:, None, :_SAMPLE_SIZE]
    n_steps = 1 + int(
        (
            (sample_scores[:-1] >= cutoffs).mean(axis=(1, 2)) > _COMPACTION_THRESHOLD
        ).sum()
    )

    partial_scores = queries[: n_steps * step].T @ columns[: n_steps * step]
    for scores, query_norm, floor, cutoff in zip(
        partial_scores, query_norms[n_steps], floors, cutoffs
    ):
        yield n_steps, floor, np.flatnonzero(
            scores + query_norm * norms[n_steps] >= cutoff
        ), scores


def branch_and_bound(
    columns: np.ndarray,
    norms: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    query_norms: np.ndarray,
    k: int,
    step: int,
    floor: float = -np.inf,
    start_step: int = 0,
    partial_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that reach `floor` and may tie or beat the k-th best, with scores.

    If `start_step` is nonzero, `partial_scores` holds every vector's score after that many steps.
    """
    scores = (
        partial_scores[candidates]
        if start_step
        else np.zeros(len(candidates), columns.dtype)
    )
    margin = _ROUNDING_TOLERANCE * norms[0].max() * query_norms[0]
    cutoff = float(floor) - margin
    for n_steps, start in enumerate(
        range(start_step * step, len(columns), step), start=start_step + 1
    ):
        dims = slice(start, start + step)
        tail_dims = slice(start + step, None)
        scores += (query[dims, None] * columns[dims].take(candidates, axis=1)).sum(
            axis=0
        )
        if len(candidates) > k:
            # Fully score the current top k. Their minimum is a lower bound on the k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            full_scores = scores[top_k] + query[tail_dims] @ columns[tail_dims].take(
                candidates[top_k], axis=1
            )
            cutoff = max(cutoff, float(full_scores.min()) - margin)
        keep_mask = (
            scores.astype(float) + norms[n_steps][candidates] * query_norms[n_steps]
            >= cutoff
        )
        candidates = candidates[keep_mask]
        scores = scores[keep_mask]
    return candidates, scores
