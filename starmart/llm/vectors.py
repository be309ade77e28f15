"""Partitions vectors into blocks for exhaustive search against a set of queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starmart.operators.keys import top_n_per_key, union_all
from starmart.runtime.scratch import materialize
from starmart.runtime.session import get_parallelism

# The flattened arrays of one block, keyed by name.
Block = dict[str, np.ndarray]

# A bounded unit of work: a block of stored vectors and a block of queries.
Tile = tuple[Block, Block]

# Results for one query in one block: the query id, and the ids and scores of the top vectors.
Hits = tuple[int, np.ndarray, np.ndarray]

# Default limit on the bytes that a search broadcasts at once.
WAVE_BYTES = 32 << 20

# Use one row per row group: Parquet buffers whole row groups, and each row here takes megabytes.
_SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "1"}


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` (as doubles), deduplicated by id.

    Rows are dropped if their id or `embedding` is null, or if any component is null or not finite.
    Among valid rows with the same id, the lexicographically smallest vector is kept.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", _is_finite)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors into a matrix with one row each, zero-padding the shorter ones."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def truncate_to_common_dimensions(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to the same width. Extra columns add nothing to a dot product."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width], right[:, :width]


def select_top_k_hits(
    query_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> Hits:
    """Return the top `k` hits by score. `ids` must be ascending so that ties go to the smaller id."""
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return query_id, ids[top_indices], scores[top_indices]


@dataclass(frozen=True)
class VectorBlockTable:
    """A materialized table with one row per vector block: `block` index, `ids` and other arrays.

    Block indices are less than `count`, and each block's arrays take at most `max_bytes`.
    """

    rows: DataFrame
    count: int
    max_bytes: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        block_size: int,
        build_arrays: Callable[[np.ndarray], Block],
        arrays_schema: str,
    ) -> VectorBlockTable:
        """Hash-partition vectors by id into blocks of about `block_size`, each sorted by id."""
        n_blocks = max(math.ceil(vectors.count() / block_size), 1)

        def build_block(group: pa.Table) -> pa.Table:
            group = group.sort_by("vec_id")
            arrays = {
                "ids": group["vec_id"].to_numpy(),
                **build_arrays(to_padded_matrix(group["vector"])),
            }
            array_columns = {
                name: pa.array([values.ravel()]) for name, values in arrays.items()
            }
            n_bytes = sum(values.nbytes for values in arrays.values())
            return pa.table(
                {"block": group["block"][:1], "n_bytes": [n_bytes], **array_columns}
            )

        bucketed = vectors.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        # A block costs far more than its size suggests, so Spark must not coalesce the partitions.
        bucketed = bucketed.repartitionById(
            min(n_blocks, get_parallelism(vectors.sparkSession)), "block"
        )
        schema = f"block int, n_bytes long, ids array<long>, {arrays_schema}"
        blocks = materialize(
            bucketed.groupBy("block").applyInArrow(build_block, schema),
            **_SINGLE_ROW_GROUP_OPTIONS,
        )
        return cls(blocks, n_blocks, blocks.agg(F.max("n_bytes")).first()[0] or 1)

    def save(self, path: str) -> None:
        self.rows.write.options(**_SINGLE_ROW_GROUP_OPTIONS).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorBlockTable:
        blocks = spark.read.parquet(path)
        n_blocks, max_bytes = blocks.agg(F.max("block") + 1, F.max("n_bytes")).first()
        return cls(blocks, n_blocks or 1, max_bytes or 1)

    def search(
        self,
        queries: VectorBlockTable,
        search_tiles: Callable[[Iterator[Tile]], Iterator[list[Hits]]],
        score_type: str,
        k: int,
        wave_bytes: int,
    ) -> DataFrame:
        """Return each query's top `k` hits across all blocks: `query_id`, `rank`, `vec_id`, `score`.

        `search_tiles` receives the tiles of one task and yields the hits for each tile.
        """

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (
                pair
                for batch in batches
                for pair in zip(batch["stored"], batch["asked"])
            )
            for hits in search_tiles(tuple(map(_row_to_block, pair)) for pair in pairs):
                query_ids, ids, scores = zip(*hits)
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(
                            query_ids, [len(hit_ids) for hit_ids in ids]
                        ),
                        "vec_id": np.concatenate(ids),
                        "score": np.concatenate(scores),
                    }
                )

        def select_top_k(hits: DataFrame) -> DataFrame:
            top_hits = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)
            return top_hits.select(
                "query_id", col("position").alias("rank"), "vec_id", "score"
            )

        schema = f"query_id long, vec_id long, score {score_type}"
        wave_results = [
            materialize(select_top_k(tiles.mapInArrow(search_partition, schema)))
            for tiles in self.waves(queries, wave_bytes)
        ]
        return (
            select_top_k(union_all(wave_results))
            if len(wave_results) > 1
            else wave_results[0]
        )

    def waves(self, queries: VectorBlockTable, wave_bytes: int) -> Iterator[DataFrame]:
        """Yield the cross join of stored blocks (`stored`) and query blocks (`asked`) in waves.

        The larger side is scanned once per wave. The smaller side is broadcast, at most `wave_bytes`
        at a time; if a single block exceeds that limit, a sort-merge join is used instead.
        """
        sides = {"asked": queries, "stored": self}
        (small_name, small_side), (large_name, large_side) = sorted(
            sides.items(), key=lambda side: side[1].count * side[1].max_bytes
        )
        join_hint = "broadcast" if small_side.max_bytes <= wave_bytes else "merge"
        blocks_per_wave = max(wave_bytes // small_side.max_bytes, 1)
        for first_block in range(0, small_side.count, blocks_per_wave):
            last_block = min(first_block + blocks_per_wave, small_side.count) - 1
            wave = small_side.rows.filter(col("block").between(first_block, last_block))
            wave = wave.select("block", small_side._arrays().alias(small_name))
            join_key = explode(sequence(lit(first_block), lit(last_block))).alias(
                "block"
            )
            replicated = large_side.rows.select(
                join_key, large_side._arrays().alias(large_name)
            )
            yield replicated.join(wave.hint(join_hint), "block").select(
                "stored", "asked"
            )

    def _arrays(self) -> Column:
        return struct(*self.rows.drop("block", "n_bytes").columns)


def _row_to_block(row: pa.StructScalar) -> Block:
    return {name: list_scalar.values.to_numpy() for name, list_scalar in row.items()}
