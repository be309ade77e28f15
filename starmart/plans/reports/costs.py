"""Expense and profit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, quarter, when, year

from starmart.functions.dates import cast_to_date, truncate_to_month
from starmart.functions.money import cast_money_total, to_money, total
from starmart.operators.keys import union_all
from starmart.plans.warehouse.expenses import PAYROLL_EXPENSE_TYPE, REPAIR_EXPENSE_TYPE
from starmart.plans.warehouse.star import open_star_schema
from starmart.schema.raw import EMPLOYEE, PAYROLL, TRIP
from starmart.sources.raw import Source


def monthly_profit(spark: SparkSession, location: str) -> DataFrame:
    """Reports monthly revenue, repair and payroll costs, profit and cumulative profit."""
    star = open_star_schema(spark, location)
    expense_type = col("expense_type")
    amount = col("amount")
    profit = col("revenue") - col("repair_cost") - col("payroll_cost")
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_profit = F.sum("profit").over(Window.orderBy("month"))
    return (
        union_all([star.revenue(), star.expenses()])
        .groupBy(truncate_to_month("full_date").alias("month"))
        .agg(
            total(when(expense_type.isNull(), amount)).alias("revenue"),
            total(when(expense_type == REPAIR_EXPENSE_TYPE, amount)).alias(
                "repair_cost"
            ),
            total(when(expense_type == PAYROLL_EXPENSE_TYPE, amount)).alias(
                "payroll_cost"
            ),
        )
        .withColumn("profit", cast_money_total(profit))
        .withColumn("cumulative_profit", cast_money_total(cumulative_profit))
    )


def expense_cube(spark: SparkSession, location: str) -> DataFrame:
    """Totals expenses by every combination of type, year and quarter; `ALL` marks a subtotal."""
    dimensions = ["expense_type", "year", "quarter"]
    # Pre-aggregate the facts, because the cube expands each input row into eight grouping sets.
    pre_aggregated = (
        open_star_schema(spark, location)
        .expenses()
        .withColumns({"year": year("full_date"), "quarter": quarter("full_date")})
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n"),
            F.sum("amount").alias("sum"),
            F.max("amount").alias("max"),
        )
    )
    return (
        pre_aggregated.withColumns(
            {column: col(column).cast("string") for column in dimensions}
        )
        .cube(*dimensions)
        .agg(
            F.sum("n").alias("n_expenses"),
            total("sum").alias("total_amount"),
            F.max("max").alias("max_amount"),
        )
        .fillna("ALL", dimensions)
    )


def staff_cost_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports each employee's total pay, tax and trip count by year.

    Reads the raw payroll table, because the expense fact table understates pay and tax.
    """
    source = Source(spark, source_dir)
    payments = source[PAYROLL].select(
        "employee_id",
        year("pay_date").alias("year"),
        to_money("amount").alias("pay"),
        to_money("tax").alias("tax"),
    )
    trips = source[TRIP].select(
        col("driver_id").alias("employee_id"),
        year(cast_to_date("starts_at")).alias("year"),
        "trip_id",
    )
    measures = {
        "n_payments": count("pay"),
        "total_pay": total("pay"),
        "total_tax": total("tax"),
        "n_trips": count("trip_id"),
    }
    role = (
        when(col("is_driver") & col("is_admin"), "both")
        .when(col("is_driver"), "driver")
        .when(col("is_admin"), "admin")
        .otherwise("none")
    )
    return (
        union_all([payments, trips])
        .groupBy("employee_id", "year")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(source[EMPLOYEE], "employee_id")
        .select("employee_id", "year", role.alias("staff_role"), *measures)
    )
