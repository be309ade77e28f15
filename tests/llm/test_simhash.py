import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm.queries import simhash_groups
from starmart.llm.rows import lookup_by_row_key, row_key
from starmart.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash,
)
from starmart.runtime.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table, rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE two",
        "a b c d",
        "É é x\x1cy\vz",
        generate_text(1, 20_000),
    ]
    actual = rows(documents(spark, texts).select("doc_id", simhash()))
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("settled", [0, 0xFFFF0000FFFF0F0F, 2**64 - 32])
@pytest.mark.parametrize("radius", [0, 1, 3])
def test_masks_cover_every_combination_of_differing_bits(settled, radius):
    masks = build_covering_masks(settled, radius)
    free_bits = [1 << bit for bit in range(64) if not settled >> bit & 1]
    assert all(mask & settled == settled and mask != settled for mask in masks)
    for differing_bits in map(sum, combinations(free_bits, radius)):
        assert any(mask & differing_bits == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(44, 64), 5))
        for _ in range(700)
    }
    chain = {(1 << 3 * step) - 1 for step in range(21)}
    fingerprints = np.array(sorted(cluster | chain), np.uint64).view(np.int64).tolist()

    levels = list(
        link_fingerprints(spark.createDataFrame(fingerprints, "long"), 3, max_bucket=8)
    )
    actual_edges = [tuple(edge) for level in levels for edge in level.collect()]
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    ]
    assert len(levels) > 1
    assert reference_component_ids(
        fingerprints, actual_edges
    ) == reference_component_ids(fingerprints, expected_edges)


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        d["doc_id"]: reference_simhash(d["text"])
        for d in read_table(small_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_component_ids(fingerprints, edges)
    assert edges
    assert rows(simhash_groups(spark, small_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(1, 50_000)
    repeated_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    data = [
        (None, long_text),
        (None, unique_text),
        (1, None),
        (2, ""),
        (3, f"{long_text} and a tail"),
        (4, long_text.upper()),
        (4, repeated_text),
        (4, repeated_text),
    ]
    docs = spark.createDataFrame(data, DOCUMENT_SCHEMA)
    return with_extra_columns(
        docs, "fingerprint", "group", "row", "row_key", "position"
    )


def test_grouping_handles_edge_case_rows(odd_docs):
    actual = rows(group_near_duplicates(odd_docs), "doc_id", "component_id")
    assert actual == [
        (None, None),
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (4, 4),
        (4, 4),
    ]


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert rows(deduplicated_df, "doc_id", "group") == [
        (n, "extra") for n in (None, 1, 3, 4)
    ]


def test_row_key_lookup_shuffles_documents_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(spark, ["text"])
    lookup_by_row_key(docs, materialize(docs.select(row_key(docs)))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
