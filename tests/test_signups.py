import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from starmart.plans.operational.signups import (
    DIMENSION_AUDIT_LOG,
    REJECTED_SIGNUP,
    append_signup_batches,
    merge_signups_into_dim_passenger,
    register_passengers,
    signup_identity_groups,
)
from starmart.schema.raw import PASSENGER
from starmart.sources.store import Store
from tests import brute_force
from tests.support import read_table, rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def normalize_tax_id(tax_id):
    return re.sub("[.-]", "", tax_id or "").rstrip(" ")


def get_unique_keys(row):
    return [row["passenger_id"], normalize_tax_id(row["tax_id"])]


def is_valid(signup):
    if None in signup.values():
        return False
    try:
        is_iso_date = (
            date.fromisoformat(signup["birth_date"]).isoformat() == signup["birth_date"]
        )
    except ValueError:
        return False
    return (
        is_iso_date
        and len(normalize_tax_id(signup["tax_id"])) <= 11
        and len(signup["name"].rstrip(" ")) <= 100
    )


def simulate_sequential_signups(
    source_dir, group_column, conflict_outcome, success_outcome
):
    """Return (id, signups, outcome) for each signup or batch, as if inserted sequentially.

    The outcome is "invalid", `conflict_outcome` or `success_outcome`.
    """
    groups = defaultdict(list)
    for signup in read_table(source_dir, "passenger_signup"):
        groups[signup[group_column]].append(signup)
    keys_by_group = {
        group_id: [key for signup in signups for key in get_unique_keys(signup)]
        for group_id, signups in groups.items()
        if all(map(is_valid, signups))
    }
    existing_keys = [
        key
        for passenger in read_table(source_dir, "passenger")
        for key in get_unique_keys(passenger)
    ]
    conflicts = set(brute_force.find_key_conflicts(keys_by_group, existing_keys))
    assert conflicts and len(conflicts) < len(keys_by_group) < len(groups)
    outcomes = {
        group_id: conflict_outcome if group_id in conflicts else success_outcome
        for group_id in keys_by_group
    }
    return [
        (group_id, signups, outcomes.get(group_id, "invalid"))
        for group_id, signups in sorted(groups.items())
    ]


def assert_stored(store, source_dir, accepted, quarantined):
    passengers = [*read_table(source_dir, "passenger"), *accepted]
    expected = sorted(
        (row["passenger_id"], str(row["birth_date"])) for row in passengers
    )
    assert (
        rows(store[PASSENGER].selectExpr("passenger_id", "string(birth_date)"))
        == expected
    )
    rejected = rows(store.quarantine[REJECTED_SIGNUP], "signup_id", "tax_id")
    assert rejected == sorted(
        (signup["signup_id"], signup["tax_id"]) for signup in quarantined
    )


def test_registration_matches_sequential_inserts(spark, folder, tmp_path):
    simulated = simulate_sequential_signups(folder, "signup_id", "skipped", "inserted")
    expected = [(signup_id, outcome) for signup_id, _, outcome in simulated]
    for _ in range(2):
        assert rows(register_passengers(spark, folder, tmp_path)) == expected
    accepted = [signup for _, (signup,), outcome in simulated if outcome == "inserted"]
    invalid = [signup for _, (signup,), outcome in simulated if outcome == "invalid"]
    assert_stored(Store.at(spark, tmp_path), folder, accepted, invalid)


def test_batch_append_matches_sequential_appends(spark, folder, tmp_path):
    simulated = simulate_sequential_signups(folder, "batch_id", "conflict", "appended")
    expected = [
        (batch_id, len(batch), outcome) for batch_id, batch, outcome in simulated
    ]
    for _ in range(2):
        assert rows(append_signup_batches(spark, folder, tmp_path)) == expected
    accepted = [
        row for _, batch, outcome in simulated if outcome == "appended" for row in batch
    ]
    rejected = [
        row for _, batch, outcome in simulated if outcome != "appended" for row in batch
    ]
    assert_stored(Store.at(spark, tmp_path), folder, accepted, rejected)


def test_identity_groups_link_signups_by_passenger_id_or_nonzero_tax_id(spark, folder):
    signups = read_table(folder, "passenger_signup")
    signup_ids_by_key = defaultdict(list)
    for signup in signups:
        passenger_id, tax_id = get_unique_keys(signup)
        if passenger_id is not None:
            signup_ids_by_key[passenger_id].append(signup["signup_id"])
        if tax_id.strip("0"):
            signup_ids_by_key[tax_id].append(signup["signup_id"])
    edges = [
        edge
        for signup_ids in signup_ids_by_key.values()
        for edge in pairwise(signup_ids)
    ]
    expected = brute_force.components(
        [signup["signup_id"] for signup in signups], edges
    )
    assert rows(signup_identity_groups(spark, folder)) == expected


def test_dimension_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = rows(merge_signups_into_dim_passenger(spark, awkward_dir, tmp_path))
    assert (
        rows(merge_signups_into_dim_passenger(spark, awkward_dir, tmp_path))
        == first_result
    )
    outcomes = rows(Store.at(spark, tmp_path).audit[DIMENSION_AUDIT_LOG], "outcome")
    assert len(outcomes) == len(read_table(awkward_dir, "passenger_signup"))
    assert set(outcomes) == {("inserted",), ("skipped",), ("set_aside",)}
