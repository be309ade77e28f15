"""Revenue by time, route and payment method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    hour,
    lit,
    quarter,
    sequence,
    substring_index,
    try_divide,
)

from starmart.functions.dates import day_of_week, truncate_to_month
from starmart.functions.money import cast_money_total, total
from starmart.operators.keys import bitmap_position, union_all
from starmart.operators.ordering import rank_descending
from starmart.plans.warehouse.dimensions import insert_payment_methods
from starmart.plans.warehouse.star import open_star_schema, with_location
from starmart.runtime.scratch import materialize
from starmart.runtime.session import use_small_partitions
from starmart.sources.store import Store


def sales() -> tuple[Column, Column]:
    """Returns the expressions that aggregate revenue facts into `n_tickets` and `revenue`."""
    return count("*").alias("n_tickets"), total("amount").alias("revenue")


def sales_rollup_aggregates() -> tuple[Column, Column]:
    """Returns the expressions that sum pre-aggregated `n_tickets` and `revenue`."""
    n_tickets = coalesce(F.sum("n_tickets"), lit(0))
    return n_tickets.alias("n_tickets"), total("revenue").alias("revenue")


def fill_missing_sales(df: DataFrame) -> DataFrame:
    """Fills null `n_tickets` and `revenue` with zero after an outer join."""
    return df.fillna({"n_tickets": 0}).withColumn(
        "revenue", cast_money_total("revenue")
    )


def revenue_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Reports tickets, distinct passengers and revenue by month, quarter, year and in total.

    The distinct count is exact. It uses a bitmap that packs up to 64 passengers into each row.
    """
    word_index, bit_mask = bitmap_position("passenger_id")
    with use_small_partitions(spark):
        facts = open_star_schema(spark, location).revenue()
        by_month = facts.groupBy(
            truncate_to_month("full_date").alias("month"), word_index.alias("word")
        )
        return materialize(
            _roll_up_periods(by_month.agg(*sales(), bit_or(bit_mask).alias("buyers")))
        )


def _roll_up_periods(monthly_sales: DataFrame) -> DataFrame:
    month = substring_index(col("month").cast("string"), "-", 2)
    year = substring_index(month, "-", 1)
    periods = array(month, concat_ws("-Q", year, quarter("month")), year, lit("total"))
    period_bitmaps = (
        monthly_sales.withColumn("period", explode(periods))
        .groupBy("period", "word")
        .agg(*sales_rollup_aggregates(), bit_or("buyers").alias("buyers"))
    )
    default_total_row = monthly_sales.sparkSession.sql(
        "SELECT 'total' AS period, 0L AS buyers"
    )
    return (
        union_all([period_bitmaps, default_total_row])
        .groupBy("period")
        .agg(
            *sales_rollup_aggregates(), F.sum(bit_count("buyers")).alias("n_passengers")
        )
        .select("period", "n_tickets", "n_passengers", "revenue")
    )


def revenue_by_route(spark: SparkSession, location: str) -> DataFrame:
    """Reports revenue by origin and destination city, ranked within each origin state."""
    star = open_star_schema(spark, location)
    by_stops = star.revenue().groupBy("origin_id", "destination_id").agg(*sales())
    by_cities = (
        with_location(with_location(by_stops, star, "origin"), star, "destination")
        .groupBy("origin_city", "origin_state", "destination_city", "destination_state")
        .agg(*sales_rollup_aggregates())
    )
    return rank_descending(by_cities, ["origin_state"], "revenue", "revenue_rank")


def revenue_by_payment_method(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the payment-method dimension and reports revenue per method, including unused ones."""
    methods = insert_payment_methods(Store.at(spark, warehouse_dir)).read()
    by_method = (
        open_star_schema(spark, location)
        .revenue()
        .groupBy("payment_method_id")
        .agg(*sales())
    )
    return fill_missing_sales(methods.join(by_method, "payment_method_id", "left"))


def purchases_by_weekday_hour(spark: SparkSession, location: str) -> DataFrame:
    """Reports ticket sales for each of the 168 hours of the week. Sunday is day 0."""
    hour_of_week = day_of_week("full_date") * 24 + hour("paid_at")
    hourly_sales = (
        open_star_schema(spark, location)
        .revenue()
        .groupBy(hour_of_week.alias("id"))
        .agg(*sales())
    )
    all_hours = fill_missing_sales(
        spark.range(0, 7 * 24, numPartitions=1).join(hourly_sales, "id", "left")
    )
    total_tickets = F.sum("n_tickets").over(Window.partitionBy())
    return all_hours.select(
        floor(col("id") / 24).cast("int").alias("day_of_week"),
        (col("id") % 24).cast("int").alias("hour"),
        "n_tickets",
        "revenue",
        try_divide("n_tickets", total_tickets).alias("ticket_share"),
    )


def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Reports gap-filled daily revenue per destination state, with rolling 7-day and YTD sums."""
    star = open_star_schema(spark, location)
    daily_revenue = materialize(
        with_location(star.revenue(), star, "destination")
        .groupBy(col("destination_state").alias("state"), "full_date")
        .agg(total("amount").alias("revenue"))
    )
    # The date array and each state's window partition are bounded by the number of calendar days.
    date_range = daily_revenue.select(
        sequence(F.min("full_date"), F.max("full_date"))
    ).scalar()
    states = daily_revenue.select("state").distinct().withColumn("days", date_range)
    date_spine = states.select("state", explode("days").alias("full_date"))
    rolling_7d_window = (
        Window.partitionBy("state").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("state", F.year("full_date")).orderBy("full_date")
    return date_spine.join(daily_revenue, ["state", "full_date"], "left").select(
        "state",
        "full_date",
        cast_money_total("revenue").alias("revenue"),
        cast_money_total(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
        cast_money_total(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )
