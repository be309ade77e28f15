"""Shared views of the raw tickets and trip suggestions.

A ticket may be delivered more than once. Duplicates are identical in every column and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct, trim

from starmart.schema.raw import ADDRESS, TICKET, TRIP
from starmart.sources.raw import Source

# Maps a suggestion's `endpoint` value to the corresponding trip column.
ENDPOINT_COLUMNS = {"origem": "origin_id", "destino": "destination_id"}


def get_ticket_keys(source: Source) -> DataFrame:
    """Returns the `passenger_id` and `trip_id` of each ticket, deduplicated."""
    return source[TICKET].select(*TICKET.primary_key).distinct()


def get_purchases(source: Source) -> DataFrame:
    """Returns the `passenger_id`, `trip_id` and `paid_at` of each ticket, deduplicated."""
    return source[TICKET].select("passenger_id", "trip_id", "paid_at").distinct()


def get_purchases_with_trips(source: Source) -> DataFrame:
    """Joins purchases to their trips, dropping those with no matching trip."""
    return get_purchases(source).join(source[TRIP], "trip_id")


def with_ticket_count(trips: DataFrame, source: Source) -> DataFrame:
    """Adds `n_tickets` to each trip, defaulting to 0 for trips with no sales."""
    ticket_counts = (
        get_ticket_keys(source).groupBy("trip_id").agg(count("*").alias("n_tickets"))
    )
    return trips.join(ticket_counts, "trip_id", "left").fillna({"n_tickets": 0})


def get_trips_with_destination(source: Source, how: str = "inner") -> DataFrame:
    """Joins trips to the `city` and `state` of their destination."""
    destinations = source[ADDRESS].select(
        col("address_id").alias("destination_id"), "city", "state"
    )
    return source[TRIP].join(destinations, "destination_id", how)


def get_requested_stops(suggestions: DataFrame) -> DataFrame:
    """Normalizes `endpoint` and keeps the suggestions for an origin or a destination."""
    normalized = suggestions.withColumn("endpoint", lower(trim("endpoint")))
    return normalized.filter(col("endpoint").isin(*ENDPOINT_COLUMNS))


def get_served_stops(trips: DataFrame) -> DataFrame:
    """Explodes each trip into two rows, one for each `endpoint` and its `address_id`."""
    endpoint_structs = (
        struct(lit(endpoint).alias("endpoint"), col(column).alias("address_id"))
        for endpoint, column in ENDPOINT_COLUMNS.items()
    )
    return trips.select("*", inline(array(*endpoint_structs)))
