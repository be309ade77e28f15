import random
from collections import Counter, defaultdict

import pytest

from starmart.llm.mixing import mix_sources, plan_mix
from starmart.llm.queries import source_mix
from tests.llm.support import DOCUMENT_SCHEMA, split_words, with_extra_columns
from tests.support import read_table, rows

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def compute_expected_targets(sizes, weight_cycle, volume, max_copies):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    capped_targets = {}
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_cap = [
            name for name, share in shares.items() if share > max_copies * sizes[name]
        ]
        if not over_cap:
            return capped_targets | shares
        capped_targets |= {name: max_copies * sizes[name] for name in over_cap}


def assert_meets_targets(plan, input_rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(input_rows)
    for source, target in compute_expected_targets(sizes, (3, 1, 2), 1.5, 2).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_plan_meets_targets_with_skew_and_edge_cases_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "é", "￿", "😀", "", None]
    data = [(n, "word " * rng.randrange(200), rng.choice(sources)) for n in range(1500)]
    data += [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "", "blank"),
        (3, "long " * 30_000, "B"),
    ]
    data += [(4, "one row many times", "hot")] * 300
    docs = spark.createDataFrame(data, SOURCED_DOCUMENT_SCHEMA)
    plan = plan_mix(docs, (3, 1, 2), 1.5)
    assert_meets_targets(plan.collect(), data)
    repartitioned_plan = plan_mix(docs.repartition(3), (3, 1, 2), 1.5)
    assert rows(plan, "doc_id", "size", "copies") == rows(
        repartitioned_plan, "doc_id", "size", "copies"
    )


def test_mix_resamples_full_rows_by_named_source_weights(spark):
    data = [(n, "three small words", "web") for n in range(100)]
    data += [(None, "three small words", None)] * 10
    data += [(7, "not wanted", "spam"), (8, None, "web")]
    docs = with_extra_columns(
        spark.createDataFrame(data, SOURCED_DOCUMENT_SCHEMA),
        "size",
        "copies",
        "row_key",
        "name",
    )
    mixed_df = mix_sources(docs, {"web": 1, None: 1}, volume=210 / 332)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(rows(mixed_df, "source", "copies")) == {
        ("web", "extra"): 50,
        (None, "extra"): 20,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(spark.createDataFrame([], SOURCED_DOCUMENT_SCHEMA), (1,)).collect()
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(spark.createDataFrame([], SOURCED_DOCUMENT_SCHEMA), (1, -1))


def test_query_meets_source_targets(spark, medium_dir):
    data = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table(medium_dir, "documents")
    ]
    plan = source_mix(spark, medium_dir).collect()
    assert_meets_targets(plan, data)
    assert all(row.taken == row.copies * row.size for row in plan)
