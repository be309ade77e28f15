"""Route network reports: graph analysis of stops, passenger transfers and unserved demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.dates import seconds_between
from starmart.functions.money import MONEY_TOTAL_TYPE
from starmart.operators.graph import shortest_paths, connected_components, page_rank
from starmart.operators.intervals import flag_followed_by_event
from starmart.operators.keys import first_per_key
from starmart.operators.ordering import asof_join_forward
from starmart.plans.tickets import (
    get_requested_stops,
    get_served_stops,
    get_ticket_keys,
    with_ticket_count,
)
from starmart.schema.raw import ADDRESS, TRIP, TRIP_SUGGESTION
from starmart.schema.table import ID
from starmart.sources.raw import Source


def _build_stop_nodes(source: Source) -> DataFrame:
    return source[ADDRESS].select(col("address_id").alias("node"))


def _build_route_edges(
    source: Source, trips: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregates the trips between two known stops into edges from `src` to `dst`."""
    endpoints = col("origin_id").alias("src"), col("destination_id").alias("dst")
    routes = trips.groupBy(*endpoints).agg(count("*").alias("n_trips"), *aggregates)
    stops = _build_stop_nodes(source)
    return routes.join(stops.toDF("src"), "src", "semi").join(
        stops.toDF("dst"), "dst", "semi"
    )


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finds the route graph's connected components, each labelled with its lowest address id."""
    source = Source(spark, source_dir)
    components = connected_components(
        _build_stop_nodes(source), _build_route_edges(source, source[TRIP])
    )
    return components.toDF("address_id", "network_id", "network_size")


def cheapest_fares_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finds the cheapest path from the stop with the most departures to every reachable stop."""
    source = Source(spark, source_dir)
    lowest_fare = F.min("fare").cast(MONEY_TOTAL_TYPE).alias("cost")
    routes = _build_route_edges(source, source[TRIP].filter("fare >= 0"), lowest_fare)
    departure_counts = routes.groupBy(col("src").alias("node")).agg(
        F.sum("n_trips").alias("n")
    )
    hub = departure_counts.orderBy(desc("n"), "node").limit(1).select("node")
    return shortest_paths(hub, routes).toDF("address_id", "total_fare", "n_legs")


def stop_importance(
    spark: SparkSession, source_dir: str, damping: float = 0.85, n_steps: int = 20
) -> DataFrame:
    """Scores the stops by PageRank, with routes weighted by the tickets sold on them."""
    source = Source(spark, source_dir)
    trips_with_sales = with_ticket_count(source[TRIP], source).filter("n_tickets > 0")
    weighted_edges = _build_route_edges(
        source, trips_with_sales, F.sum("n_tickets").alias("weight")
    )
    return page_rank(_build_stop_nodes(source), weighted_edges, damping, n_steps).toDF(
        "address_id", "score"
    )


def _find_transfer_candidates(
    trips: DataFrame, max_wait: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Returns the arrivals and departures that allow a transfer at `via_id` within `max_wait`."""
    arrivals = trips.withColumns(
        {"via_id": col("destination_id"), "at": col("ends_at")}
    )
    departures = trips.withColumns({"via_id": col("origin_id"), "at": col("starts_at")})
    shifted_departures = departures.withColumn("at", col("at") - max_wait)
    return (
        flag_followed_by_event(
            arrivals, departures, ["via_id"], max_wait, "is_linked"
        ).filter("is_linked"),
        flag_followed_by_event(
            shifted_departures, arrivals, ["via_id"], max_wait, "is_linked"
        ).filter("is_linked"),
    )


def passenger_connections(
    spark: SparkSession, source_dir: str, max_wait_minutes: int = 120
) -> DataFrame:
    """Counts passenger transfers by origin, transfer stop and destination to suggest direct routes.

    A ticket connects to the passenger's earliest other trip that leaves the arrival stop within
    `max_wait_minutes`. Trips with no possible transfer are filtered out before joining tickets.
    """
    source = Source(spark, source_dir)
    max_wait = timedelta(minutes=max_wait_minutes)
    arriving_trips, departing_trips = _find_transfer_candidates(source[TRIP], max_wait)
    departure_key = struct(col("starts_at").alias("at"), col("trip_id").alias("turn"))
    arrival_key = struct(col("ends_at").alias("at"), lit(None).cast(ID).alias("turn"))
    # A circular trip that ends at or before its start can match itself in the as-of join, so it
    # gets a second lookup key that searches after its own departure.
    can_self_match = expr("origin_id = destination_id AND ends_at <= starts_at")
    lookup_keys = array_compact(array(arrival_key, when(can_self_match, departure_key)))

    arrivals = arriving_trips.select(
        "trip_id", "origin_id", "via_id", "ends_at", inline(lookup_keys)
    )
    departures = departing_trips.select(
        "trip_id", "via_id", "destination_id", inline(array(departure_key))
    )
    tickets = get_ticket_keys(source)
    connections = asof_join_forward(
        tickets.join(arrivals, "trip_id"),
        tickets.join(departures, "trip_id").drop("trip_id"),
        key=["passenger_id", "via_id"],
        order=["at", "turn"],
        name="onward",
    ).filter(
        expr("onward.turn != trip_id") & (col("onward.at") <= col("ends_at") + max_wait)
    )

    total_wait_minutes = (
        F.sum(seconds_between("ends_at", "onward.at")).cast("double") / 60
    )
    return (
        first_per_key(
            connections, ["passenger_id", "trip_id"], ["onward.at", "onward.turn"]
        )
        .groupBy("origin_id", "via_id", "onward.destination_id")
        .agg(
            count("*").alias("n_connections"),
            (total_wait_minutes / count("*")).alias("avg_wait_minutes"),
        )
    )


def unserved_suggestions(
    spark: SparkSession, source_dir: str, within_days: int = 30
) -> DataFrame:
    """Lists suggested stops that no trip served in the `within_days` days after a suggestion."""
    source = Source(spark, source_dir)
    stop_key = ["address_id", "endpoint"]
    requested_stops = get_requested_stops(source[TRIP_SUGGESTION]).withColumnRenamed(
        "suggested_at", "at"
    )
    served_stops = get_served_stops(source[TRIP]).withColumnRenamed("starts_at", "at")
    return (
        flag_followed_by_event(
            requested_stops,
            served_stops,
            stop_key,
            timedelta(days=within_days),
            "served",
        )
        .groupBy(*stop_key)
        .agg(
            count("*").alias("n_suggestions"),
            count_if(~col("served")).alias("n_unserved"),
        )
        .filter("n_unserved > 0")
        .join(source[ADDRESS], "address_id")
        .select(*stop_key, "city", "state", "n_suggestions", "n_unserved")
    )
