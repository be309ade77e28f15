"""Test warehouse loads against a hand-computed example and across repeated runs."""

from datetime import date

import pytest

from starmart.cli import all_jobs
from starmart.operators.constraints import ConstraintViolation
from starmart.plans.warehouse.expenses import load_fact_expense
from tests.support import (
    assert_matches_sql,
    ids,
    make_records,
    rows,
    read_visible_files,
)

TABLES = {
    "vehicle": make_records("vehicle_id plate", (5, "ABC-1D23"), (7, "XYZ9K88")),
    "employee": make_records("employee_id is_admin", (1, False), (2, True), (3, True)),
    "passenger": ids("passenger_id", 100, 200),
    "address": make_records(
        "address_id city state",
        (10, "Olinda", "PE"),
        (20, "Palmas", "TO"),
        (30, "Palmas", "PR"),
    ),
    "trip": make_records(
        "trip_id starts_at ends_at origin_id destination_id fare",
        (1, "2024-03-02 08:00", "2024-03-02 09:00", 10, 20, "10.00"),
        (2, "2024-03-02 09:00", "2024-03-02 10:00", 10, 30, "20.00"),
        (3, "2024-03-03 23:30", "2024-03-04 01:00", 20, 10, "30.00"),
        (0, "2024-03-02 08:00", "2024-03-02 09:00", 99, 20, "40.00"),
    ),
    "event_feed": make_records(
        "line_no event_date event_name city state category",
        (2, "2024-03-02", "Feira", "Palmas", "TO", "Cultura"),
        (4, "2024-03-02", "Regata", "Palmas", "TO", ""),
        (6, "2024-03-03", "Mostra", "Palmas", "TO", "Cultura"),
        (1, "2024-03-02", "", "Palmas", "TO", "Cultura"),
        (3, "02/03/2024", "Auto", "Olinda", "PE", None),
        (5, "2024-03-02", "Auto", "Olinda", "PE ", None),
    ),
    "ticket": make_records(
        "passenger_id trip_id paid_at",
        (100, 0, "2024-02-29 10:00"),
        (100, 1, "2024-02-29 10:00"),
        (100, 2, "2024-02-29 10:00"),
        (200, 2, "2024-02-29 10:00"),
        (200, 3, "2024-02-29 10:00:00.5"),
        (200, 9, "2024-02-29 10:00"),
        (300, 1, "2024-02-29 10:00"),
    ),
    "maintenance": make_records(
        "maintenance_id vehicle_id service_date cost",
        (1, 5, "2024-03-31", 1.005),
        (2, 5, "2024-03-31", 50.0),
        (3, 7, "2024-03-31", 70.0),
        (4, 8, "2024-03-31", 80.0),
    ),
    "payroll": make_records(
        "payroll_id employee_id pay_date amount",
        (1, 2, "2024-03-31", 900.0),
        (2, 3, "2024-03-31", 800.0),
        (3, 3, "2024-03-31", 5.0),
        (4, 2, "2024-04-01", 600.0),
    ),
}


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"employee": []}, "no employee"),
        ({"vehicle": []}, "no vehicle"),
        (
            {"maintenance": [{"vehicle_id": 5, "cost": float("nan")}]},
            "not an amount of money",
        ),
    ],
)
def test_expense_load_raises_on_invalid_input(spark, make_source, changes, complaint):
    with pytest.raises(Exception, match=complaint):
        load_fact_expense(spark, make_source(**{**TABLES, **changes}))


def test_maintenance_falls_back_to_lowest_employee_id_without_admins(
    spark, make_source
):
    source_dir = make_source(**{**TABLES, "employee": ids("employee_id", 9, 6)})
    assert rows(load_fact_expense(spark, source_dir), "employee_id", "vehicle_id") == [
        (6, 5),
        (6, 7),
    ]


STAR_SCHEMA_REPORTS = {
    name: job for name, job in all_jobs().items() if "location" in job.__annotations__
}


@pytest.mark.parametrize(
    "name", [n for n in all_jobs() if n.startswith(("load_dim", "load_fact"))]
)
def test_table_load_is_idempotent(spark, small_dir, tmp_path, name):
    load_job = all_jobs()[name]
    load_job(spark, small_dir, tmp_path)
    files_before = read_visible_files(tmp_path)
    assert_matches_sql(load_job(spark, small_dir, tmp_path), load_job, small_dir)
    assert files_before.items() <= read_visible_files(tmp_path).items()
