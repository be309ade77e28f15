"""Test that operators reuse intermediate results instead of rescanning large tables."""

import pytest

from starmart.operators.keys import IdSet, split_repeated_ids, split_repeats
from starmart.schema.raw import TICKET
from tests.support import with_read_counter, rows


@pytest.fixture
def n_read(spark):
    return spark.sparkContext.accumulator(0)


@pytest.mark.parametrize("n_ids", [0, 100])
def test_cached_id_set_scans_ids_once_across_lookups(spark, n_read, n_ids):
    id_set = IdSet(with_read_counter(spark.range(n_ids), n_read), keep=True)
    for probe_df in (spark.range(200), spark.range(-200, 300)):
        assert (
            id_set.flag(probe_df, "id", "is_known").filter("is_known").count() == n_ids
        )
    assert n_read.value == n_ids


@pytest.mark.parametrize("max_words", [1, 100])
def test_cached_id_set_is_exact_regardless_of_size_limit(spark, max_words):
    members_df = spark.createDataFrame([(None,), (-1,), (64,), (64,)], "id long")
    probe_df = spark.createDataFrame([(None,), (-1,), (63,), (64,)], "id long")
    flagged_df = IdSet(members_df, max_words, keep=True).flag(
        probe_df, "id", "is_known"
    )
    assert rows(flagged_df) == [(None, False), (-1, True), (63, False), (64, True)]


@pytest.mark.parametrize(
    "split, key", [(split_repeats, ["id"]), (split_repeated_ids, "id")]
)
def test_duplicate_check_scans_once_when_keys_are_unique(spark, n_read, split, key):
    _, duplicates_df = split(with_read_counter(spark.range(100), n_read), key)
    assert rows(duplicates_df) == []
    assert n_read.value == 100


@pytest.mark.parametrize(
    "split, key", [(split_repeats, ["id"]), (split_repeated_ids, "id")]
)
def test_repeated_null_keys_count_as_duplicates(spark, split, key):
    unique_df, duplicates_df = split(
        spark.createDataFrame([(None,), (None,), (1,)], "id long"), key
    )
    assert (rows(unique_df), rows(duplicates_df)) == ([(1,)], [(None,), (None,)])
