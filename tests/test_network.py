from collections import Counter

import pytest

from starmart.plans.reports.network import (
    cheapest_fares_from_hub,
    passenger_connections,
    route_network_components,
    stop_importance,
)
from tests import brute_force
from tests.support import ids, read_table, make_records, rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def network(folder):
    stops = {address["address_id"] for address in read_table(folder, "address")}
    legs = {
        trip["trip_id"]: (trip["origin_id"], trip["destination_id"], trip["fare"])
        for trip in read_table(folder, "trip")
        if {trip["origin_id"], trip["destination_id"]} <= stops
    }
    return stops, legs


def test_route_network_components_match_brute_force(spark, folder):
    stops, legs = network(folder)
    expected = brute_force.components(stops, [leg[:2] for leg in legs.values()])
    assert rows(route_network_components(spark, folder)) == expected


def test_cheapest_fares_match_brute_force(spark, folder):
    legs = [leg for leg in network(folder)[1].values() if leg[2] >= 0]
    departures = Counter(leg[0] for leg in legs)
    hub = min(departures, key=lambda stop: (-departures[stop], stop))
    assert rows(cheapest_fares_from_hub(spark, folder)) == brute_force.cheapest_paths(
        hub, legs
    )


def test_stop_importance_matches_reference_page_rank(spark, awkward_dir):
    stops, legs = network(awkward_dir)
    tickets = {
        (row["passenger_id"], row["trip_id"])
        for row in read_table(awkward_dir, "ticket")
    }
    weights = Counter(legs[trip_id][:2] for _, trip_id in tickets if trip_id in legs)
    expected = brute_force.page_rank(stops, weights)
    assert dict(rows(stop_importance(spark, awkward_dir))) == pytest.approx(
        expected, rel=1e-10
    )


def test_circular_trip_does_not_connect_to_itself(spark, make_source):
    trips = make_records(
        "trip_id origin_id destination_id starts_at ends_at",
        (1, 7, 7, "2024-03-02 08:00", "2024-03-02 07:50"),
        (2, 7, 8, "2024-03-02 09:50", "2024-03-02 11:00"),
        (3, 7, 9, "2024-03-02 09:50", "2024-03-02 11:00"),
    )
    source = make_source(trip=trips, ticket=ids("trip_id", 1, 2, 3))
    assert rows(passenger_connections(spark, source)) == [(7, 7, 8, 1, 120.0)]
