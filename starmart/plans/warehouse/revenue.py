"""Revenue fact: the fare for each ticket, linked to the event at the passenger's destination.

Facts are keyed by passenger and payment timestamp. If a passenger pays for several tickets in the
same microsecond, the lowest trip id is kept and the other fares are dropped; `audit` reports them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, when

from starmart.functions.dates import (
    cast_to_date,
    is_in_months,
    truncate_to_month,
    time_of_day,
    combine_date_and_time,
)
from starmart.operators.keys import (
    IdSet,
    deduplicate_mostly_unique,
    first_per_key,
    probably_among,
    split_by_bloom_filter,
    split_repeated_ids,
    aggregate_by_key,
    union_all,
)
from starmart.operators.monthly import joined_by_month
from starmart.plans.warehouse.dimensions import (
    CASH_PAYMENT_METHOD_ID,
    insert_missing_dates,
    insert_new_members,
    insert_payment_methods,
    get_calendar_keys,
    members,
)
from starmart.plans.warehouse.events import EVENT_JOIN_KEY, ingest_event_feed
from starmart.runtime.scratch import staged
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import TICKET, TRIP
from starmart.schema.star import DIM_EVENT, DIM_LOCATION, DIM_PASSENGER, FACT_REVENUE
from starmart.schema.table import ID, REASON_FIELD
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import ROWS_PER_FILE, Table, count_rows_by_month

PURCHASE_KEY = ("passenger_id", "paid_at")

# Deduplication order that keeps the same ticket as a daily incremental load would.
FIRST_RECORDED_ORDER = ("recorded_on", "trip_id")

REJECTED_TICKET = TICKET.side_table(REASON_FIELD)


def build_priced_trips(
    trips: DataFrame, locations: DataFrame, events: DataFrame | None
) -> DataFrame:
    """Return the trip attributes needed for tickets: route, `amount` and the `is_routed` flag.

    If `events` is given, add the lowest `event_id` at the destination on the departure date.
    Locations and events are looked up per trip, so the much larger ticket table is joined only once.
    """
    routed_trips = _build_routed_trips(trips, IdSet(locations.select("location_id")))
    priced_trips = routed_trips.drop("event_date")
    if events is None:
        return priced_trips
    return _with_event_id(
        _with_destination_city(routed_trips, locations), events
    ).select(*priced_trips.columns, "event_id")


def _build_routed_trips(trips: DataFrame, location_ids: IdSet) -> DataFrame:
    """Return the `build_priced_trips` columns, with the `event_date` join key but no `event_id`."""
    flagged = location_ids.flag(
        location_ids.flag(trips, "origin_id", "departs"), "destination_id", "arrives"
    )
    return flagged.select(
        "trip_id",
        (col("departs") & col("arrives")).alias("is_routed"),
        "origin_id",
        "destination_id",
        "vehicle_id",
        col("fare").alias("amount"),
        cast_to_date("starts_at").alias("event_date"),
    )


def _with_destination_city(trips: DataFrame, locations: DataFrame) -> DataFrame:
    agg_exprs = (min_by(name, "location_id").alias(name) for name in ("city", "state"))
    city_lookup = aggregate_by_key(locations, ["location_id"], *agg_exprs)
    return trips.join(
        city_lookup.toDF("destination_id", "city", "state"), "destination_id", "left"
    )


def _with_event_id(trips: DataFrame, events: DataFrame) -> DataFrame:
    first_events = aggregate_by_key(
        events, EVENT_JOIN_KEY, F.min("event_id").alias("event_id")
    )
    return trips.join(first_events, EVENT_JOIN_KEY, "left")


def _with_stored_event_id(trips: DataFrame, warehouse: Store) -> DataFrame:
    """Add `event_id`, prefiltering events by trip date and trips by Bloom filter before the join."""
    trip_dates = broadcast(trips.select("event_date").distinct())
    events = warehouse[DIM_EVENT].join(trip_dates, "event_date", "left_semi")
    trips_with_city = _with_destination_city(trips, warehouse[DIM_LOCATION])
    unmatched, candidates = split_by_bloom_filter(
        trips_with_city, events.select(EVENT_JOIN_KEY), events.count()
    )
    return union_all([unmatched, _with_event_id(candidates, events)]).select(
        *trips.columns, "event_id"
    )


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    unique_trips, duplicate_candidates = split_repeated_ids(trips, "trip_id")
    return unique_trips.unionByName(
        first_per_key(duplicate_candidates, ["trip_id"], ["trip_id"])
    )


def build_trip_lookup(
    trips: DataFrame, locations: DataFrame, events: DataFrame | None
) -> DataFrame:
    """Return priced trips for the fact table, deduplicated so the ticket join cannot fan out."""
    return build_priced_trips(_deduplicate_trips(trips), locations, events).drop(
        "vehicle_id"
    )


def build_warehouse_trip_lookup(warehouse: Store, trips: DataFrame) -> DataFrame:
    """Run `build_trip_lookup` against the stored dimensions."""
    return build_trip_lookup(trips, warehouse[DIM_LOCATION], warehouse[DIM_EVENT])


def get_sold_trips(source: Source) -> DataFrame:
    """Return the trips with at least one ticket in the source."""
    return _filter_sold_trips(
        IdSet(source[TICKET].select("trip_id"), keep=True), source[TRIP]
    )


def _filter_sold_trips(sold_trip_ids: IdSet, trips: DataFrame) -> DataFrame:
    return (
        sold_trip_ids.flag(trips, "trip_id", "is_sold")
        .filter("is_sold")
        .drop("is_sold")
    )


def _ticket_rejection_reason() -> Column:
    return (
        when(col("is_routed").isNull(), "unknown_trip")
        .when(~col("is_routed"), "unknown_address")
        .when(~col("has_passenger"), "unknown_passenger")
        .alias("reason")
    )


def with_trip_columns(
    tickets: DataFrame, trips: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tickets to their priced trips and add `payment_method_id`."""
    return _with_payment_method(tickets.join(trips, "trip_id", how))


def _with_payment_method(tickets: DataFrame) -> DataFrame:
    # Source tickets have no payment method, so all of them default to cash.
    return tickets.withColumn("payment_method_id", lit(CASH_PAYMENT_METHOD_ID).cast(ID))


def validate_tickets(
    tickets: DataFrame, trips: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return every ticket with its priced trip columns and a rejection `reason`.

    `reason` is `unknown_trip`, `unknown_address`, `unknown_passenger`, or null for valid tickets.
    """
    trip_columns = trips.drop("trip_id", "is_routed").columns
    passenger_ids = IdSet(passengers.select("passenger_id"))
    priced_tickets = with_trip_columns(
        passenger_ids.flag(tickets, "passenger_id", "has_passenger"), trips, "left"
    )
    return priced_tickets.select(
        *TICKET.columns, *trip_columns, "payment_method_id", _ticket_rejection_reason()
    )


class TicketParentKeys(NamedTuple):
    """Parent key sets used to check the referential integrity of tickets."""

    trips: IdSet
    routed_trips: IdSet
    passengers: IdSet


def build_ticket_parent_keys(
    trips: DataFrame, passengers: DataFrame
) -> TicketParentKeys:
    """Build the parent key sets. The priced `trips` are read twice and should be materialized."""
    id_sets = run_concurrently(
        trips.sparkSession,
        lambda: IdSet(trips.select("trip_id"), keep=True),
        lambda: IdSet(trips.filter("is_routed").select("trip_id"), keep=True),
        lambda: IdSet(passengers.select("passenger_id"), keep=True),
    )
    return TicketParentKeys(*id_sets)


def with_rejection_reason(tickets: DataFrame, parents: TicketParentKeys) -> DataFrame:
    """Add only the `reason` column of `validate_tickets`, without shuffling the tickets."""
    trip_ids, routed_ids, passenger_ids = parents
    flagged = routed_ids.flag(
        trip_ids.flag(tickets, "trip_id", "has_trip"), "trip_id", "is_routed"
    )
    return (
        passenger_ids.flag(flagged, "passenger_id", "has_passenger")
        .withColumn("is_routed", when(col("has_trip"), col("is_routed")))
        .select(*tickets.columns, _ticket_rejection_reason())
    )


def deduplicate_valid_tickets(
    tickets: DataFrame,
    trips: DataFrame,
    passengers: DataFrame,
    order: Sequence[str] = ("trip_id",),
) -> DataFrame:
    """Return the first valid ticket for each purchase key, sorted by `order`."""
    validated = with_rejection_reason(
        tickets, build_ticket_parent_keys(trips, passengers)
    )
    valid_tickets = validated.filter("reason IS NULL").drop("reason")
    return deduplicate_mostly_unique(valid_tickets, PURCHASE_KEY, order)


def validate_raw_tickets(source: Source, events: DataFrame | None = None) -> DataFrame:
    """Run `validate_tickets` against the source's own addresses and passengers."""
    trips = build_priced_trips(source[TRIP], members(source, DIM_LOCATION), events)
    return validate_tickets(source[TICKET], trips, members(source, DIM_PASSENGER))


def build_revenue_facts(
    source: Source, events: DataFrame | None = None, order: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the facts that loading `source` into an empty warehouse would produce."""
    valid_tickets = (
        validate_raw_tickets(source, events)
        .filter(col("reason").isNull())
        .drop("reason")
    )
    return first_per_key(valid_tickets, PURCHASE_KEY, order)


def load_revenue_dimensions(warehouse: Store, source: Source) -> None:
    """Load every dimension of the revenue fact except the calendar."""
    run_concurrently(
        warehouse.spark,
        lambda: ingest_event_feed(warehouse, source),
        lambda: insert_new_members(warehouse, source, DIM_PASSENGER),
        lambda: insert_new_members(warehouse, source, DIM_LOCATION),
        lambda: insert_payment_methods(warehouse),
    )


def with_fact_keys(purchases: DataFrame, warehouse: Store) -> DataFrame:
    """Add the `calendar_id`, `time_of_day` and `month` keys derived from `paid_at`."""
    key_columns = {
        "full_date": cast_to_date("paid_at"),
        "month": truncate_to_month("paid_at"),
        "time_of_day": time_of_day("paid_at"),
    }
    return purchases.withColumns(key_columns).join(
        broadcast(get_calendar_keys(warehouse)), "full_date"
    )


def add_revenue(
    warehouse: Store,
    source: Source,
    order: Sequence[str] = ("trip_id",),
    trips: DataFrame | None = None,
    parents: TicketParentKeys | None = None,
) -> Table:
    """Insert new purchases, keeping the first ticket by `order` for each purchase key.

    The dimensions must already be loaded. Tickets that fail a foreign key check are quarantined.
    When loading many batches, precompute `trips` with `build_warehouse_trip_lookup` and derive
    `parents` from them with `build_ticket_parent_keys`.
    """
    if trips is None:
        is_incremental = source.recorded_since or source.recorded_before
        required_trips = _deduplicate_trips(
            get_sold_trips(source) if is_incremental else source[TRIP]
        )
        location_ids = IdSet(warehouse[DIM_LOCATION].select("location_id"), keep=True)
        with staged(
            _build_routed_trips(required_trips, location_ids).drop("vehicle_id")
        ) as trips:
            return add_revenue(warehouse, source, order, trips)

    fact_table = warehouse.table(FACT_REVENUE)
    tickets = source[TICKET]
    quarantine = warehouse.quarantine.table(REJECTED_TICKET)
    validated = with_rejection_reason(
        tickets, parents or build_ticket_parent_keys(trips, warehouse[DIM_PASSENGER])
    )

    def insert_new_facts() -> None:
        # Deduplicate before the trip join, so only new facts are enriched with trip columns.
        valid_tickets = validated.filter("reason IS NULL").drop("reason")
        # A ticket can only match an existing fact if its month partition already has data.
        stored_months = fact_table.months_added_after(0)
        is_late = is_in_months("paid_at", stored_months)
        is_cached = tickets.storageLevel != StorageLevel.NONE
        new_tickets = _select_ticket_keys(
            deduplicate_mostly_unique(
                valid_tickets.filter(~is_late), PURCHASE_KEY, order, is_cached=is_cached
            )
        )
        candidate_tickets = _select_ticket_keys(tickets.filter(~is_late))
        if stored_months:
            new_purchases = _filter_new_purchases(
                valid_tickets.filter(is_late), tickets.filter(is_late), warehouse
            )
            with staged(
                _select_ticket_keys(first_per_key(new_purchases, PURCHASE_KEY, order))
            ) as late_tickets:
                _write_facts(
                    warehouse,
                    union_all([new_tickets, late_tickets]),
                    trips,
                    union_all([candidate_tickets, late_tickets]),
                )
        else:
            _write_facts(warehouse, new_tickets, trips, candidate_tickets)

    rejected_tickets = validated.filter("reason IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        insert_new_facts,
        lambda: quarantine.insert_ignore(rejected_tickets),
    )
    return fact_table


def _select_ticket_keys(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        *PURCHASE_KEY, "trip_id", truncate_to_month("paid_at").alias("month")
    )


def _write_facts(
    warehouse: Store,
    new_tickets: DataFrame,
    trips: DataFrame,
    candidate_tickets: DataFrame,
) -> None:
    """Append `new_tickets` as facts, using one shuffle for the trip join and month partitioning.

    If `trips` has no `event_id`, events are looked up only for the trips in `candidate_tickets`.
    """

    def with_events(trips: DataFrame, sold_trip_ids: IdSet) -> DataFrame:
        return _with_stored_event_id(
            _filter_sold_trips(sold_trip_ids, trips), warehouse
        )

    prepare_trips = None if "event_id" in trips.columns else with_events
    with joined_by_month(
        new_tickets, trips, "trip_id", candidate_tickets, ROWS_PER_FILE, prepare_trips
    ) as priced_tickets:
        facts = with_fact_keys(_with_payment_method(priced_tickets), warehouse)
        warehouse.table(FACT_REVENUE).append_gathered(facts)


def _filter_new_purchases(
    valid_tickets: DataFrame, tickets: DataFrame, warehouse: Store
) -> DataFrame:
    """Anti-join `valid_tickets`, a subset of `tickets`, with the purchases stored for their months."""
    return valid_tickets.join(
        _prefilter_stored_purchases(tickets, warehouse), list(PURCHASE_KEY), "left_anti"
    )


def _prefilter_stored_purchases(tickets: DataFrame, warehouse: Store) -> DataFrame:
    """Return the stored purchases that may match `tickets`.

    An incremental load contains whole months plus a few late-arriving tickets for earlier ones,
    so whether prefiltering is worthwhile (see `prefilter_by_keys`) is decided per month.
    """
    incoming_counts = count_rows_by_month(tickets.select("paid_at"))
    facts = warehouse.table(FACT_REVENUE).scan(list(incoming_counts))
    stored_counts = count_rows_by_month(facts.select("month"))
    sparse_months = {
        month: n
        for month, n in incoming_counts.items()
        if 2 * n < stored_counts.get(month, 0)
    }
    stored_facts = with_paid_at(facts, warehouse)
    if not sparse_months:
        return stored_facts
    is_sparse = col("month").isin(list(sparse_months))
    late_keys = tickets.filter(is_in_months("paid_at", sparse_months)).select(
        *PURCHASE_KEY
    )
    filtered = probably_among(
        stored_facts.filter(is_sparse), late_keys, sum(sparse_months.values())
    )
    return stored_facts.filter(~is_sparse).unionByName(filtered)


def load_revenue(warehouse: Store, source: Source) -> Table:
    """Load the revenue fact and all of its dimensions."""
    with warehouse.loading(FACT_REVENUE.name):
        run_concurrently(
            warehouse.spark,
            lambda: insert_missing_dates(warehouse, source, (TICKET, TRIP)),
            lambda: load_revenue_dimensions(warehouse, source),
        )
        return add_revenue(warehouse, source)


def with_paid_at(facts: DataFrame, warehouse: Store) -> DataFrame:
    """Add `full_date` and `paid_at` to stored revenue facts."""
    facts_with_date = facts.join(broadcast(get_calendar_keys(warehouse)), "calendar_id")
    return facts_with_date.withColumn(
        "paid_at", combine_date_and_time("full_date", "time_of_day")
    )


def with_event_name(facts: DataFrame, warehouse: Store) -> DataFrame:
    """Add `event_name`. The many facts with a null `event_id` bypass the join."""
    event_names = warehouse[DIM_EVENT].select(
        "event_id", col("name").alias("event_name")
    )
    facts_with_event = facts.filter("event_id IS NOT NULL").join(
        event_names, "event_id", "left"
    )
    return union_all([facts_with_event, facts.filter("event_id IS NULL")])


def load_fact_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the revenue fact and return it with calendar keys resolved to dates."""
    warehouse = Store.at(spark, warehouse_dir)
    facts = load_revenue(warehouse, Source(spark, source_dir)).read()
    return facts.join(broadcast(get_calendar_keys(warehouse)), "calendar_id").select(
        "full_date",
        "passenger_id",
        "time_of_day",
        "payment_method_id",
        "origin_id",
        "destination_id",
        "amount",
        "event_id",
    )
