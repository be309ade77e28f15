"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Candidate pairs are found with covering locality-sensitive hashing (Pagh, SODA 2016). Each
fingerprint is bucketed under several bit masks, chosen so that any two fingerprints within the
radius agree on all bits of at least one mask. A bucket that is too large for one task is split
recursively, using masks over the bits in which its members still differ. There are no false
negatives, and no task processes an oversized bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.functions import ColumnOrName
from starmart.llm.batches import to_utf8_bytes, rebatch_by_key
from starmart.llm.rows import lookup_by_row_key, row_key, text_or_empty
from starmart.operators.graph import connected_components
from starmart.operators.keys import aggregate_by_key, top_n_per_key, union_all
from starmart.runtime.scratch import replace_materialized, materialize, release

N_BITS = 64
SHINGLE_SEED = 42


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of `shingle_words` words is hashed with XXH64. A
    shorter text forms a single shingle. Each bit is set by majority vote across the hashes, with
    ties resolving to 0. Text that is null or has no words gets the fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return fingerprint_udf(text_or_empty(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, N_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return np.packbits(majority, bitorder="little").view("<i8").item()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group` and `row_key` for each input row.

    Fingerprints that differ in at most `max_distance` bits are linked, and each connected component
    forms a group. `component_id` is the group's smallest `doc_id`, and is null only if all its ids
    are null. `group` is its smallest fingerprint, which is unique even when ids are duplicated.
    Texts without words share the fingerprint 0 and are linked like any other. Duplicate rows are
    all returned, and other columns are ignored. `max_bucket` affects only performance.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint, row_key(docs)))
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    edge_dfs = list(link_fingerprints(nodes.select("node"), max_distance, max_bucket))
    members = nodes.join(connected_components(nodes, union_all(edge_dfs)), "node")
    members = replace_materialized(
        nodes, members.select("node", "first_id", "component")
    )
    release(*edge_dfs)

    component_ids = aggregate_by_key(
        members, ["component"], F.min("first_id").alias("component_id")
    )
    groups = members.join(component_ids, "component").select(
        col("node").alias("fingerprint"),
        "component_id",
        col("component").alias("group"),
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "group", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by content hash. Only one copy of an exact duplicate is
    kept. See `group_near_duplicates` for how groups are defined.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = top_n_per_key(
        groups, ["group"], [asc_nulls_last("doc_id"), "row_key"], 1
    )
    return lookup_by_row_key(docs, representatives)


def build_covering_masks(fixed_bits: int, radius: int) -> list[int]:
    """Build masks containing `fixed_bits` such that some mask excludes any `radius` other bits.

    Each free bit is assigned a non-zero vector of `radius + 1` bits. Each such vector `v` defines a
    mask: the bits whose vector has an odd dot product with `v`. The vectors of any `radius` bits
    cannot span the space, so some `v` is orthogonal to all of them. Unit vectors are assigned
    first, so every mask fixes at least one more bit as long as more than `radius` bits are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [1 << bit for bit in range(N_BITS) if not fixed_bits >> bit & 1]
    assignments = list(zip(free_bits, cycle(vectors)))
    free_bit_masks = {
        sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(fixed_bits | mask for mask in free_bit_masks)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `src`, `dst` edges that connect fingerprints within `radius`.

    The edges give the same connected components as linking every such pair. `fingerprints` must be
    a single column of distinct values. One DataFrame is yielded per level of masks, and each level
    roughly halves the free bits of the buckets that are still oversized.
    """
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "the radius must not be negative, and max_bucket at least 2 ** radius"
        )
    find_edges = partial(_link_within_buckets, radius=radius)
    pending = fingerprints.toDF("fingerprint").withColumn(
        "settled", lit(0).cast("long")
    )
    while True:
        bucketed = _assign_buckets(pending, radius)
        differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(
                F.count("*").alias("size"), bitwise_not(differing_bits).alias("settled")
            )
            .filter(col("size") > max_bucket)
        )
        small_bucket_rows = bucketed.join(
            oversized_buckets, "bucket", "anti"
        ).repartition("bucket")
        edges = small_bucket_rows.sortWithinPartitions("bucket").mapInArrow(
            find_edges, "src long, dst long"
        )
        yield materialize(edges)
        if oversized_buckets.isEmpty():
            release(pending, oversized_buckets)
            return
        oversized_bucket_rows = bucketed.join(oversized_buckets, "bucket").select(
            "fingerprint", "settled"
        )
        pending = replace_materialized(pending, oversized_bucket_rows.distinct())
        release(oversized_buckets)


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    @arrow_udf("array<long>")
    def covering_masks_udf(fixed_bits: pa.Array) -> pa.Array:
        unique_fixed_bits, inverse = np.unique(
            fixed_bits.to_numpy().view(np.uint64), return_inverse=True
        )
        mask_families = [
            np.array(build_covering_masks(int(bits), radius), np.uint64)
            for bits in unique_fixed_bits
        ]
        signed_masks = [family.view(np.int64) for family in mask_families]
        return pa.array(signed_masks, pa.list_(pa.int64())).take(inverse)

    bucket = xxhash64("settled", "mask", col("fingerprint").bitwiseAND(col("mask")))
    masked = fingerprints.withColumn("mask", explode(covering_masks_udf("settled")))
    return masked.select(bucket.alias("bucket"), "fingerprint")


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, emitting at most one edge per fingerprint in a batch."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(batch))
        bits = fingerprints.view(np.uint64)
        for offset in count(1):
            rows = rows[rows + offset < len(batch)]
            rows = rows[buckets[rows] == buckets[rows + offset]]
            if not len(rows):
                break
            matched_rows = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius
            ]
            roots = _union_sets(
                roots, node_idx[matched_rows], node_idx[matched_rows + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets and compress paths so every node points to its set's minimum."""
    while (parents[left] != parents[right]).any():
        root_pairs = np.sort([parents[left], parents[right]], axis=0)
        np.minimum.at(parents, root_pairs[1], root_pairs[0])
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
