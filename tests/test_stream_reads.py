"""Test that the revenue stream reads each micro-batch once and static table IDs once per run."""

import pytest

from starmart.plans.warehouse import revenue
from starmart.sources.store import Store
from starmart.streaming import facts
from starmart.streaming.inbox import MicroBatch
from tests.support import assert_odd_sales_loaded, with_read_counter, read_table


def count_cached_rdds(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_tickets_and_parent_tables_are_read_once(
    spark, odd_sales_dir, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    original_getitem = MicroBatch.__getitem__
    batch_ids = set()
    id_set_columns = []
    original_id_set = revenue.IdSet

    def getitem_spy(batch, spec):
        batch_ids.add(batch.id)
        return with_read_counter(original_getitem(batch, spec), read_counter)

    def id_set_spy(ids_df, **options):
        id_set_columns.extend(ids_df.columns)
        return original_id_set(ids_df, **options)

    monkeypatch.setattr(MicroBatch, "__getitem__", getitem_spy)
    monkeypatch.setattr(revenue, "IdSet", id_set_spy)
    cached_before = count_cached_rdds(spark)
    facts.stream_fact_revenue(spark, odd_sales_dir, tmp_path)
    assert_odd_sales_loaded(Store.at(spark, tmp_path))
    assert len(batch_ids) > 1
    assert read_counter.value == len(read_table(odd_sales_dir, "ticket"))
    assert sorted(id_set_columns) == [
        "location_id",
        "passenger_id",
        "trip_id",
        "trip_id",
    ]
    assert count_cached_rdds(spark) <= cached_before


def test_duplicate_detection_runs_once_per_batch(spark, odd_sales_dir, writes):
    facts.stream_fact_revenue(spark, odd_sales_dir)
    fact_writes = [write for write in writes if "time_of_day" in write.columns]
    assert fact_writes and not any(
        "bit_or" in columns for write in fact_writes for columns in write.shuffles
    )


def test_failed_batch_is_unpersisted(spark, sales_dir, monkeypatch):
    def fail(*_):
        raise OSError("simulated power cut")

    monkeypatch.setattr(facts, "add_revenue", fail)
    cached_before = count_cached_rdds(spark)
    with pytest.raises(Exception, match="power cut"):
        facts.stream_fact_revenue(spark, sales_dir)
    assert count_cached_rdds(spark) <= cached_before
