"""Fleet reports: vehicle margin, usage between repairs and schedule conflicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, floor, lag, lit

from starmart.functions.dates import cast_to_date
from starmart.functions.money import cast_money_total, to_money
from starmart.operators.intervals import find_overlapping_pairs
from starmart.operators.keys import first_per_key, union_all
from starmart.plans.tickets import with_ticket_count
from starmart.plans.warehouse.revenue import build_revenue_facts
from starmart.schema.raw import MAINTENANCE, TRIP, VEHICLE
from starmart.sources.raw import Source


def vehicle_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares the revenue of each vehicle's trips with the cost of its repairs."""
    source = Source(spark, source_dir)
    repairs = source[MAINTENANCE].withColumn("cost", to_money("cost"))
    deduplicated_repairs = first_per_key(
        repairs, ["vehicle_id", "service_date"], ["maintenance_id"]
    )
    metric_dfs = [
        source[TRIP].select("vehicle_id", "trip_id"),
        build_revenue_facts(source).select("vehicle_id", "amount"),
        deduplicated_repairs.select("vehicle_id", "cost"),
    ]
    totals = (
        union_all(metric_dfs)
        .groupBy("vehicle_id")
        .agg(
            count("trip_id").alias("n_trips"),
            F.sum("amount").alias("earned"),
            F.sum("cost").alias("spent"),
        )
    )
    return (
        source[VEHICLE]
        .join(totals, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            coalesce("n_trips", lit(0)).alias("n_trips"),
            cast_money_total("earned").alias("revenue"),
            cast_money_total("spent").alias("repair_cost"),
            cast_money_total(
                cast_money_total("earned") - cast_money_total("spent")
            ).alias("margin"),
        )
    )


def usage_between_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts the days, trips and tickets between each vehicle's consecutive service dates.

    A trip on a service date counts towards the next service.
    """
    source = Source(spark, source_dir)
    repairs = source[MAINTENANCE].select("vehicle_id", "service_date", "maintenance_id")
    trips = with_ticket_count(source[TRIP], source).select(
        "vehicle_id", cast_to_date("starts_at").alias("service_date"), "n_tickets"
    )
    # Pre-aggregate by day to bound the window partition size, regardless of trip volume.
    daily_usage = (
        union_all([repairs, trips])
        .groupBy("vehicle_id", "service_date")
        .agg(
            count("maintenance_id").alias("n_repairs"),
            count("n_tickets").alias("n_trips"),
            F.sum("n_tickets").alias("n_tickets"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("service_date")
    preceding_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        n: coalesce(F.sum(n).over(preceding_window), lit(0))
        for n in ("n_trips", "n_tickets")
    }

    def diff_from_previous_service(metric: str) -> Column:
        return (col(metric) - lag(metric, default=0).over(vehicle_window)).alias(metric)

    previous_service_date = lag("service_date").over(vehicle_window)
    return (
        daily_usage.withColumns(running_totals)
        .filter("n_repairs > 0")
        .select(
            "vehicle_id",
            "service_date",
            "n_repairs",
            datediff("service_date", previous_service_date).alias(
                "days_since_previous"
            ),
            *map(diff_from_previous_service, running_totals),
        )
    )


def vehicle_schedule_conflicts(
    spark: SparkSession, source_dir: str, turnaround_minutes: int = 10
) -> DataFrame:
    """Finds overlapping trip pairs per vehicle, including turnaround time after each trip."""
    return _find_schedule_conflicts(
        Source(spark, source_dir)[TRIP], "vehicle_id", turnaround_minutes
    )


def driver_schedule_conflicts(
    spark: SparkSession, source_dir: str, rest_minutes: int = 30
) -> DataFrame:
    """Finds overlapping trip pairs per bus driver, including rest time after each trip."""
    return _find_schedule_conflicts(
        Source(spark, source_dir)[TRIP], "driver_id", rest_minutes
    )


def _find_schedule_conflicts(
    trips: DataFrame, resource_col: str, buffer_minutes: int
) -> DataFrame:
    intervals = trips.filter("ends_at > starts_at").select(
        resource_col,
        col("trip_id").alias("id"),
        col("starts_at").alias("start"),
        (col("ends_at") + timedelta(minutes=buffer_minutes)).alias("end"),
    )
    return find_overlapping_pairs(intervals, [resource_col]).select(
        col("id_a").alias("trip_a"),
        col("id_b").alias("trip_b"),
        resource_col,
        floor("shared_seconds").cast("bigint").alias("overlap_seconds"),
    )
