"""Reports on the impact of events on revenue and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, try_divide, when

from starmart.operators.keys import top_n_per_key
from starmart.plans.events.matching import trips_with_event_flag
from starmart.plans.reports.revenue import sales_rollup_aggregates, sales
from starmart.plans.tickets import with_ticket_count
from starmart.plans.warehouse.star import open_star_schema
from starmart.schema.star import DIM_EVENT
from starmart.sources.raw import Source


def revenue_by_event_category(spark: SparkSession, location: str) -> DataFrame:
    """Aggregates revenue by year and by the category of the matched event, if any."""
    star = open_star_schema(spark, location)
    year = F.year("full_date").alias("year")
    return (
        star.revenue_with_events()
        .groupBy(year, "event_id")
        .agg(*sales())
        .join(star.dimension(DIM_EVENT), "event_id", "left")
        .groupBy(
            "year",
            col("event_id").isNotNull().alias("has_event"),
            coalesce("category", lit("")).alias("category"),
        )
        .agg(*sales_rollup_aggregates())
    )


def top_events_by_state(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Returns the top `k` events by revenue in each state."""
    star = open_star_schema(spark, location)
    sales_by_event = star.revenue_with_events().groupBy("event_id").agg(*sales())
    events = sales_by_event.join(star.dimension(DIM_EVENT), "event_id")
    return top_n_per_key(
        events, ["state"], [desc("revenue"), "line_no", "event_id"], k
    ).select(
        "state",
        "position",
        "line_no",
        col("name").alias("event_name"),
        "city",
        "event_date",
        "n_tickets",
        "revenue",
    )


def event_demand_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares tickets per trip on event days with other days, for each destination city."""
    source = Source(spark, source_dir)
    trips = trips_with_event_flag(source).filter(col("city").isNotNull())
    has_event = col("has_event")
    n_tickets = col("n_tickets")
    tickets_per_event_trip = try_divide("event_tickets", "event_trips")
    tickets_per_other_trip = try_divide("other_tickets", "other_trips")
    return (
        with_ticket_count(trips, source)
        .groupBy("city", "state")
        .agg(
            count_if(has_event).alias("event_trips"),
            count_if(~has_event).alias("other_trips"),
            F.sum(when(has_event, n_tickets).otherwise(0)).alias("event_tickets"),
            F.sum(when(~has_event, n_tickets).otherwise(0)).alias("other_tickets"),
        )
        .withColumn("lift", try_divide(tickets_per_event_trip, tickets_per_other_trip))
    )
