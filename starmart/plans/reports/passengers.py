"""Reports by passenger.

All counter sales share one account, so tickets are heavily skewed on `passenger_id`. These reports
avoid shuffling all of a passenger's tickets into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, months_between, struct

from starmart.functions.dates import truncate_to_month
from starmart.functions.money import cast_money_total, total
from starmart.operators.ordering import (
    preceding_sum,
    last_preceding_value,
    with_running_columns,
    rank_descending,
)
from starmart.plans.reports.revenue import (
    sales_rollup_aggregates,
    sales,
    fill_missing_sales,
)
from starmart.plans.tickets import get_purchases_with_trips
from starmart.plans.warehouse.star import open_star_schema
from starmart.schema.star import DIM_PASSENGER
from starmart.sources.raw import Source


def passenger_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lists each passenger's purchases in time order, with a running total of the fares."""
    tickets = get_purchases_with_trips(Source(spark, source_dir)).select(
        "passenger_id", "trip_id", "paid_at", "fare"
    )
    return with_running_columns(
        tickets,
        group=["passenger_id"],
        order=["paid_at", "trip_id"],
        n_earlier=preceding_sum(lit(1)),
        spent_earlier=preceding_sum("fare"),
        previous_paid_at=last_preceding_value("paid_at"),
    ).select(
        "passenger_id",
        "trip_id",
        (col("n_earlier") + 1).alias("position"),
        "paid_at",
        "fare",
        cast_money_total(col("spent_earlier") + col("fare")).alias("running_total"),
        "previous_paid_at",
    )


def passenger_value(spark: SparkSession, location: str) -> DataFrame:
    """Ranks all passengers by total spend, with latest purchase and most frequent destination."""
    star = open_star_schema(spark, location)
    top_destination = min_by(
        "destination_id", struct(-col("n_tickets"), "destination_id")
    )
    passenger_sales = (
        star.revenue()
        .groupBy("passenger_id", "destination_id")
        .agg(*sales(), F.max("paid_at").alias("paid_at"))
        .groupBy("passenger_id")
        .agg(
            *sales_rollup_aggregates(),
            F.max("paid_at").alias("last_paid_at"),
            top_destination.alias("top_destination_id"),
        )
    )
    passengers = star.dimension(DIM_PASSENGER).select("passenger_id")
    passenger_totals = fill_missing_sales(
        passengers.join(passenger_sales, "passenger_id", "left")
    )
    return rank_descending(passenger_totals, [], "revenue", "revenue_rank")


def passenger_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Reports monthly retention and revenue for passenger cohorts, by month of first purchase."""
    facts = open_star_schema(spark, location).revenue()
    monthly_sales = facts.groupBy(
        "passenger_id", truncate_to_month("full_date").alias("month")
    ).agg(*sales())

    # Each partition of both windows has at most one row per month.
    cohort_month = F.min("month").over(Window.partitionBy("passenger_id"))
    cohort_size = F.max("n_passengers").over(Window.partitionBy("cohort_month"))
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        monthly_sales.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_passengers"), total("revenue").alias("revenue"))
        .withColumn("retention", col("n_passengers") / cohort_size)
    )
