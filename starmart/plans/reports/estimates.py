"""Approximate ridership metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
)

from starmart.functions.dates import truncate_to_month, seconds_between
from starmart.plans.tickets import (
    get_purchases,
    get_trips_with_destination,
    with_ticket_count,
)
from starmart.runtime.scratch import materialize
from starmart.schema.raw import TICKET, TRIP
from starmart.schema.table import DATE, TEXT, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store

# 2^14 registers: about 8 kB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

RIDER_SKETCH = TableSpec(
    "rider_sketch",
    primary_key=("state", "month"),
    fields=(Field("state", TEXT), Field("month", DATE), Field("sketch", "binary")),
)


def approx_distinct_riders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimates distinct passengers per destination state by month, by year and in total.

    Stores a HyperLogLog sketch per state and month. Longer periods merge the stored sketches
    without rescanning the tickets.
    """
    source = Source(spark, source_dir)
    sketches = Store.at(spark, output_dir, "sketches").fresh_table(RIDER_SKETCH)
    sketches.append(
        source[TICKET]
        .join(get_trips_with_destination(source), "trip_id")
        .groupBy("state", truncate_to_month("paid_at").alias("month"))
        .agg(hll_sketch_agg("passenger_id", SKETCH_PRECISION).alias("sketch"))
    )
    month = substring_index(col("month").cast(TEXT), "-", 2)
    periods = array(month, substring_index(month, "-", 1), lit("total"))
    return (
        sketches.read()
        .withColumn("period", explode(periods))
        .groupBy("state", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("riders"))
    )


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates quantiles of the seconds from purchase to departure, per destination state."""
    source = Source(spark, source_dir)
    lead_time = seconds_between("paid_at", "starts_at").cast("double")
    quantiles = percentile_approx(
        lead_time, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_purchases(source)
        .join(get_trips_with_destination(source), "trip_id")
        .groupBy("state")
        .agg(
            count("*").alias("n_tickets"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Finds the routes that account for at least `min_share` of all tickets.

    Pre-aggregating by trip reduces the data enough that exact counts cost no more than a sketch.
    """
    source = Source(spark, source_dir)
    routes = materialize(
        with_ticket_count(source[TRIP], source)
        .filter("n_tickets > 0")
        .groupBy("origin_id", "destination_id")
        .agg(F.sum("n_tickets").alias("n_tickets"))
    )
    total_tickets = routes.select(F.sum("n_tickets")).scalar()
    return routes.filter(col("n_tickets") / total_tickets >= min_share)
