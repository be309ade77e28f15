"""Tests for exact key lookups and deduplication that avoid shuffling most rows."""

import pytest

from starmart.operators.constraints import (
    ConstraintViolation,
    raise_on_violations,
    find_unique_key_violations,
    find_constraint_violations,
)
from starmart.operators.keys import (
    IdSet,
    deduplicate_mostly_unique,
    split_repeats,
    bloom_anti_join,
)
from starmart.runtime.session import TARGET_PARTITION_BYTES, use_small_partitions
from starmart.schema.table import ID, Field, TableSpec
from tests.support import rows, get_shuffled_columns


@pytest.mark.parametrize("max_words", [1, 100])
def test_id_set_is_exact_with_and_without_shuffle_fallback(spark, configure, max_words):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    known_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    lookup_ids = [None, *sorted([*known_ids, -64, 1, 62, 127, 2**40, 2**63 - 2])]
    members_df = spark.createDataFrame(
        [(n,) for n in (*known_ids, 63, None)], "id long"
    )
    df = spark.createDataFrame(
        [(n, "x") for n in lookup_ids], "parent long, payload string"
    )
    flagged_df = IdSet(members_df, max_words).flag(df, "parent", "is_known")
    assert rows(flagged_df) == [(n, "x", n in known_ids) for n in lookup_ids]
    assert any(
        "payload" in columns for columns in get_shuffled_columns(flagged_df)
    ) == (max_words == 1)


def test_split_repeats_separates_only_duplicate_keys(spark):
    unique_df, duplicates_df = split_repeats(
        spark.range(1003).selectExpr("id % 1000 AS k"), ["k"]
    )
    assert rows(duplicates_df) == [(0,), (0,), (1,), (1,), (2,), (2,)]
    assert unique_df.count() == 997


@pytest.mark.parametrize("max_words", [1, 1000])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, max_words):
    monkeypatch.setattr("starmart.operators.keys.MAX_SET_WORDS", max_words)
    monkeypatch.setattr("starmart.operators.keys.MAX_FILTER_WORDS", max_words)
    df = spark.range(260).selectExpr("nullif(id % 200, 0) AS k", "id")
    existing_df = spark.range(50, 150).toDF("k")
    expected = [(n or None, n) for n in range(200)]
    assert rows(deduplicate_mostly_unique(df, ["k"], ["id"])) == expected
    assert (
        rows(deduplicate_mostly_unique(df, ["k"], ["id"], existing_df))
        == expected[:50] + expected[150:]
    )
    assert rows(bloom_anti_join(df, existing_df, 100)) == rows(
        df.join(existing_df, "k", "anti")
    )


def test_validation_reports_row_count_per_violated_constraint(spark):
    fields = (Field("id", ID), Field("stop_id", ID, required=False, parent="stop"))
    spec = TableSpec("visit", ("id",), fields)
    visits = spark.createDataFrame(
        [(1, 63), (1, 63), (2, -1), (3, None), (4, 62)], spec.ddl
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        raise_on_violations(
            find_constraint_violations(spec, visits, {"stop": spark.range(63)})
        )
    assert (
        str(exc_info.value)
        == "visit: repeated id (2 rows); visit: unknown stop_id (3 rows)"
    )


@pytest.mark.parametrize(
    "asked, used", [("1g", TARGET_PARTITION_BYTES), ("64KB", 65536), ("900b", 900)]
)
def test_use_small_partitions_caps_and_restores_partition_size(
    spark, configure, asked, used
):
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: asked})
    with use_small_partitions(spark):
        with use_small_partitions(spark):
            assert spark.conf.get(config_key) == str(used)
        assert spark.conf.get(config_key) == str(used)
    assert spark.conf.get(config_key) == asked


def test_bitmap_aggregation_finds_duplicate_ids_exactly(spark):
    duplicate_ids = [None, -(2**63), -1, 63, 2**63 - 1, 2**63 - 1]
    df = spark.createDataFrame(
        [(n,) for n in (*duplicate_ids * 2, *range(64, 500), 62)], "id long"
    )
    violations = find_unique_key_violations(
        TableSpec("stop", ("id",), (Field("id", ID),)), df, ["id"]
    )
    assert any(
        {"count", "bit_or"} <= columns for columns in get_shuffled_columns(violations)
    )
    assert rows(violations, "n_rows") == [(2,), (2,), (2,), (2,), (4,)]


@pytest.mark.parametrize("max_words", [1, 100])
def test_foreign_keys_are_shuffled_only_if_parent_ids_exceed_size_limit(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr("starmart.operators.constraints.MAX_SET_WORDS", max_words)
    spec = TableSpec("visit", ("stop_id",), (Field("stop_id", ID, parent="stop"),))
    visits = spark.range(200).toDF("stop_id")
    shuffle_counts = []
    original_count = type(visits).count

    def count_spy(df):
        shuffle_counts.append(len(get_shuffled_columns(df)))
        return original_count(df)

    monkeypatch.setattr(type(visits), "count", count_spy)
    raise_on_violations(
        find_constraint_violations(spec, visits, {"stop": spark.range(200)})
    )
    assert shuffle_counts[-1] == (2 if max_words == 1 else 1)
    with pytest.raises(ConstraintViolation, match=r"unknown stop_id \(71 rows\)"):
        raise_on_violations(
            find_constraint_violations(spec, visits, {"stop": spark.range(1, 130)})
        )
