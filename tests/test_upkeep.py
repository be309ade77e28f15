"""Test feed reloads, failed loads, compaction, corrections, restores and the load test."""

from datetime import date

import pytest

from starmart.operators.constraints import ConstraintViolation
from starmart.plans.warehouse.revenue import load_fact_revenue
from starmart.plans.warehouse.upkeep import (
    REVENUE_CORRECTION,
    compact_facts,
    correct_revenue,
)
from starmart.runtime.paths import SharedPath
from starmart.schema.star import FACT_REVENUE
from starmart.sources.store import Store
from tests.support import ids, make_records, rows, texts, read_visible_files

PARENT_TABLES = {
    "vehicle": ids("vehicle_id", 1),
    "employee": ids("employee_id", 1),
    "passenger": ids("passenger_id", *range(10)),
    "address": make_records("address_id city state", (1, "Olinda", "PE")),
    "trip": make_records("trip_id fare", (1, "10.00"), (2, "20.00")),
}


def test_compaction_recovers_from_crash_and_skips_compact_partitions(
    spark, make_source, tmp_path, monkeypatch
):
    tickets = [{"passenger_id": n, "paid_at": "2024-02-05 10:00"} for n in range(9)]
    tickets.append({"passenger_id": 9, "paid_at": "2024-01-05 10:00"})
    for batch in (tickets[4:], tickets):
        load_fact_revenue(spark, make_source(**PARENT_TABLES, ticket=batch), tmp_path)
    warehouse = Store.at(spark, tmp_path)
    january_partition = "fact_revenue/load=1/month=2024-01-01"
    expected_facts = rows(warehouse[FACT_REVENUE])
    january_files = read_visible_files(tmp_path / january_partition)
    original_move_to = SharedPath.move_to

    def move_and_fail(path, target):
        original_move_to(path, target)
        if "_superseded" in target.uri:
            raise OSError("simulated power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "move_to", move_and_fail)
        compact_facts(spark, tmp_path)
    assert rows(warehouse[FACT_REVENUE]) == expected_facts

    assert rows(compact_facts(spark, tmp_path), "n_rows", "n_files") == [(1, 1), (9, 1)]
    assert rows(compact_facts(spark, tmp_path, 4), "n_rows", "n_files") == [
        (1, 1),
        (9, 3),
    ]
    assert len(read_visible_files(tmp_path / "fact_revenue")) == 4
    load_fact_revenue(spark, make_source(**PARENT_TABLES, ticket=tickets), tmp_path)
    assert rows(warehouse[FACT_REVENUE]) == expected_facts
    assert (
        january_files
        and read_visible_files(tmp_path / january_partition) == january_files
    )


def test_correction_matches_full_rebuild_and_is_idempotent(
    spark, make_source, tmp_path
):
    tickets = make_records(
        "passenger_id trip_id paid_at",
        (1, 3, "2024-01-05 10:00"),
        (2, 2, "2024-02-05 10:00"),
        (2, 1, "2024-02-05 10:00"),
        (3, 1, "2024-03-01 10:00"),
    )
    event = {"event_date": "2024-03-02", "city": "Olinda", "state": "PE"}
    feed = [{**event, "line_no": 9}, {**event, "line_no": 4}]
    trips = [*PARENT_TABLES["trip"], {"trip_id": 3, "starts_at": "2024-01-06 08:00"}]
    partial_dir, full_dir = (
        make_source(
            **{**PARENT_TABLES, "trip": trips},
            ticket=tickets[: 2 * n],
            event_feed=feed[:n]
        )
        for n in (1, 2)
    )
    load_fact_revenue(spark, partial_dir, tmp_path)
    warehouse = Store.at(spark, tmp_path)
    january_partition = "fact_revenue/load=1/month=2024-01-01"

    expected = ["2 | 2024-02-05 10:00:00 | 1 | 1 | 1 | 1 | 20.00 | 10.00 | 9 | 4"]
    assert texts(correct_revenue(spark, full_dir, tmp_path)) == expected
    stored = texts(warehouse[FACT_REVENUE], "passenger_id", "amount", "event_id")
    assert stored == ["1 | 1.00 | None", "2 | 10.00 | 2", "3 | 10.00 | 2"]

    files_before = read_visible_files(tmp_path)
    assert texts(correct_revenue(spark, full_dir, tmp_path)) == []
    assert read_visible_files(tmp_path) == files_before and read_visible_files(
        tmp_path / january_partition
    )
    assert texts(warehouse.audit[REVENUE_CORRECTION]) == expected
