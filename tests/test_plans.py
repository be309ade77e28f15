"""Test physical plan properties that affect performance at scale but not the results."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count

from starmart.functions.dates import is_in_months
from starmart.operators.keys import aggregate_by_key
from starmart.plans.events.feed import events_at_place
from starmart.plans.events.review import near_duplicate_events
from starmart.plans.events.scrape import rejected_event_cards
from starmart.plans.reports.revenue import (
    purchases_by_weekday_hour,
    revenue_calendar_rollup,
)
from starmart.runtime.paths import SharedPath
from starmart.runtime.session import TARGET_PARTITION_BYTES
from starmart.sources import tables
from starmart.sources.cards import extract_cards
from starmart.streaming.tickets import PURCHASE_SESSION
from tests.support import card, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_revenue_report_prunes_columns_and_avoids_sort_aggregate(
    spark, small_dir, plan_of
):
    plan = plan_of(purchases_by_weekday_hour(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "paid_at:timestamp_ntz,passenger_id:bigint,trip_id:bigint",
        "trip_id:bigint,fare:decimal(20,2),destination_id:bigint,origin_id:bigint",
        "passenger_id:bigint",
        "address_id:bigint",
    }
    assert "SortAggregate" not in plan and "Python" not in plan


def test_lookup_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(events_at_place(spark, small_dir, "Olinda", "PE", "2025-02-05"))
    assert re.search(r"PushedFilters:.*EqualTo\(city,Olinda\)", plan)


def test_month_filter_is_pushed_down(spark, small_dir, plan_of):
    tickets_df = spark.read.parquet(f"{small_dir}/ticket.parquet")
    plan = plan_of(
        tickets_df.filter(is_in_months("paid_at", ["2024-12-01", "2025-01-01"]))
    )
    assert re.search(
        r"PushedFilters:.*OrEqual\(paid_at,2024-12-01.*Than\(paid_at,2025-02-01", plan
    )


def test_pages_are_parsed_once(spark, small_dir, plan_of):
    assert plan_of(rejected_event_cards(spark, small_dir)).count("cards_of(") == 1


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 0, id) AS k", "id"
    )
    joined_df = df.join(aggregate_by_key(df, ["k"], count("*")), "k")
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_rollup_counts_distinct_passengers_exactly_in_small_partitions(
    spark, make_source, writes
):
    passenger_ids = [-(2**63), -1, *range(130), 2**63 - 1]
    days = ("2024-01-05", "2024-01-06", "2024-04-05")
    source_dir = make_source(
        passenger=[{"passenger_id": n} for n in passenger_ids],
        address=[{"address_id": 1}],
        trip=[{"trip_id": n} for n in range(len(days))],
        ticket=[
            {"passenger_id": n, "trip_id": trip_id, "paid_at": day}
            for trip_id, day in enumerate(days)
            for n in passenger_ids[trip_id:]
        ],
    )
    assert rows(
        revenue_calendar_rollup(spark, source_dir),
        "period",
        "n_tickets",
        "n_passengers",
    ) == [
        ("2024", 396, 133),
        ("2024-01", 265, 133),
        ("2024-04", 131, 131),
        ("2024-Q1", 265, 133),
        ("2024-Q2", 131, 131),
        ("total", 396, 133),
    ]
    (write,) = writes
    assert write.task_bytes == str(TARGET_PARTITION_BYTES)
    assert not any({"period", "passenger_id"} <= columns for columns in write.shuffles)


def test_near_duplicate_search_uses_small_partitions(spark, make_source, writes):
    feed = [
        {"line_no": n, "event_name": name}
        for n, name in enumerate(["Feira", "Fera", "Baile"])
    ]
    pairs_df = near_duplicate_events(spark, make_source(event_feed=feed))
    assert rows(pairs_df) == [(0, 1, 1)]
    assert writes[-1].columns == pairs_df.columns
    assert {write.task_bytes for write in writes} == {str(TARGET_PARTITION_BYTES)}
    assert any({"signature", "other_id"} <= columns for columns in writes[-1].shuffles)


def test_merge_on_read_merges_only_updated_rows(spark, tmp_path, monkeypatch):
    table = tables.MergeOnReadTable(
        SharedPath(spark, str(tmp_path)), PURCHASE_SESSION, "last_paid_at"
    )
    timestamp_sql = "TIMESTAMP_NTZ '2024-03-02 08:00'"
    sessions_df = spark.range(500).selectExpr("id", timestamp_sql, timestamp_sql, "1L")
    sessions_df = sessions_df.toDF(*PURCHASE_SESSION.columns)
    table.revise(sessions_df.limit(0), sessions_df, "first")
    old_df = sessions_df.filter("passenger_id < 2")
    table.revise(
        old_df, old_df.withColumn("n_tickets", col("passenger_id") + 1), "second"
    )

    merged_row_counts = []
    original_merge = tables.standing_rows

    def merge_spy(signed_df):
        merged_row_counts.append(signed_df.count())
        return original_merge(signed_df)

    monkeypatch.setattr(tables, "standing_rows", merge_spy)
    expected = [(n, 2 if n == 1 else 1) for n in range(500)]
    assert rows(table.read(), "passenger_id", "n_tickets") == expected
    assert merged_row_counts == [2]


def test_card_parser_limits_output_batch_size(spark, monkeypatch):
    monkeypatch.setattr("starmart.sources.cards.CARDS_PER_BATCH", 4)
    pages = pa.table(
        {"page_id": [1, 2, 3, 4], "html": [card() * 3, "", card() * 3, card() * 3]}
    )
    pages_df = spark.createDataFrame(pages)
    parsers = []
    original_map_in_arrow = type(pages_df).mapInArrow

    def map_in_arrow_spy(df, parser, schema):
        parsers.append(parser)
        return original_map_in_arrow(df, parser, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", map_in_arrow_spy)
    actual = rows(extract_cards(pages_df), "page_id", "card_no", "reason")
    assert actual == [
        (page_id, card_no, None) for page_id in (1, 3, 4) for card_no in (1, 2, 3)
    ]
    assert [batch.num_rows for batch in parsers[0](pages.to_batches())] == [4, 4, 1]
