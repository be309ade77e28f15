"""Tests for loading the operational store and enforcing its constraints."""

from datetime import date

import pytest

from starmart.operators.constraints import ConstraintViolation
from starmart.plans.operational.load import load_operational_store, get_quarantine_spec
from starmart.schema import raw
from starmart.sources.store import Store
from tests.support import (
    ids,
    read_table,
    make_records,
    rows,
    write_table,
    write_tables,
)


def test_parent_rejection_cascades_to_child_rows(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        vehicle=make_records(
            "vehicle_id plate", (1, "AAA"), (2, "AAA     "), (3, "AAA-0000")
        ),
        employee=make_records(
            "employee_id tax_id is_driver", (1, "1", True), (2, "2", False)
        ),
        passenger=ids("passenger_id", 1),
        address=ids("address_id", 1),
        trip=make_records(
            "trip_id vehicle_id driver_id", (1, 1, 1), (2, 2, 1), (3, 1, 2)
        ),
        ticket=ids("trip_id", 1, 1, 1, 2, 2),
    )
    passenger_addresses = make_records(
        "address_id passenger_id", (1, 1), (2, 1), (None, 1)
    )
    write_table(
        tmp_path / "source" / "passenger_address.parquet",
        raw.PASSENGER_ADDRESS,
        passenger_addresses,
    )
    store = Store.at(spark, tmp_path / "store")
    assert ("ticket", 1, 4) in rows(
        load_operational_store(spark, source, store.folder.uri)
    )

    def get_rejected_rows(spec, column):
        return rows(
            store.quarantine[get_quarantine_spec(spec)], column, "reason", "n_rows"
        )

    assert get_rejected_rows(raw.VEHICLE, "vehicle_id") == [
        (2, "duplicate_key", 1),
        (3, "too_long", 1),
    ]
    assert get_rejected_rows(raw.TRIP, "trip_id") == [
        (2, "unknown_parent", 1),
        (3, "unknown_parent", 1),
    ]
    assert get_rejected_rows(raw.TICKET, "trip_id") == [
        (1, "duplicate_key", 2),
        (2, "unknown_parent", 2),
    ]
    assert get_rejected_rows(raw.PASSENGER_ADDRESS, "address_id") == [
        (None, "missing_value", 1),
        (2, "unknown_parent", 1),
    ]
    assert len(store.table_names()) == 12
    assert rows(store[raw.DRIVER]) == [(1,)]


def test_conflicting_rows_with_same_primary_key_fail_the_load(spark, make_source):
    source = make_source(
        address=make_records("address_id city", (1, "Olinda"), (1, "Palmas"))
    )
    with pytest.raises(ConstraintViolation, match="address: repeated address_id"):
        load_operational_store(spark, source)
