"""Tests for the late-arriving data and driver schedule audits, using hand-computed results."""

from starmart.plans.reports.fleet import driver_schedule_conflicts
from starmart.plans.warehouse.audit import events_listed_too_late, recording_delays
from starmart.streaming.facts import stream_fact_revenue
from tests.support import ids, make_records, rows, texts


def test_duplicate_late_ticket_is_counted_once(spark, make_source):
    tickets = make_records(
        "trip_id paid_at recorded_on",
        (1, "2024-01-05 10:00", "2024-01-31"),
        *[(2, "2024-01-30 10:00", "2024-02-02")] * 2,
    )
    assert texts(recording_delays(spark, make_source(ticket=tickets))) == [
        "ticket | 2024-01-01 | 2 | 1 | 26 | 2024-02-02"
    ]


def test_late_event_audit_matches_revenue_loaded_before_the_event(spark, make_source):
    source = make_source(
        passenger=ids("passenger_id", 1, 2),
        address=make_records("address_id city state", (1, "Olinda", "PE")),
        trip=make_records("trip_id fare", (1, "10.00"), (2, "20.00")),
        ticket=make_records(
            "passenger_id trip_id recorded_on",
            (1, 2, "2024-03-03"),
            (1, 1, "2024-03-09"),
            (2, 1, "2024-03-05"),
        ),
        event_feed=make_records(
            "line_no event_date event_name city state recorded_on",
            (7, "2024-03-02", "Frevo", "Olinda", "PE", "2024-03-05"),
        ),
    )
    assert (
        texts(stream_fact_revenue(spark, source), "passenger_id", "amount")[0]
        == "1 | 20.00"
    )
    assert texts(events_listed_too_late(spark, source)) == [
        "7 | Frevo | 2024-03-05 | 1 | 20.00"
    ]


def test_insufficient_rest_between_trips_is_a_schedule_conflict(spark, make_source):
    trips = make_records(
        "trip_id driver_id starts_at ends_at",
        (1, 1, "2024-03-02 08:00", "2024-03-02 09:00"),
        (2, 1, "2024-03-02 09:10", "2024-03-02 10:00"),
        (3, 1, "2024-03-02 10:30", "2024-03-02 11:00"),
        (4, 2, "2024-03-02 08:00", "2024-03-02 11:00"),
    )
    (conflict,) = rows(
        driver_schedule_conflicts(spark, make_source(trip=trips), rest_minutes=30)
    )
    assert conflict == (1, 2, 1, 1200)
