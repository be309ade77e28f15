"""Audits of the fact loads: skipped rows, late-arriving data and source reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    last_day,
    lit,
    struct,
    when,
)

from starmart.functions import ColumnOrName, as_column
from starmart.functions.dates import cast_to_date, truncate_to_month
from starmart.functions.money import cast_money_total, to_money, total
from starmart.operators.keys import first_per_key, aggregate_by_key, union_all
from starmart.plans.tickets import get_purchases
from starmart.plans.warehouse.dimensions import CALENDAR_COLUMNS
from starmart.plans.warehouse.events import EVENT_JOIN_KEY, get_valid_events
from starmart.plans.warehouse.expenses import (
    EXPENSE_KEY,
    EXPENSE_DEDUP_ORDER,
    REPAIR_EXPENSE_TYPE,
    get_all_expenses,
)
from starmart.plans.warehouse.revenue import (
    FIRST_RECORDED_ORDER,
    PURCHASE_KEY,
    build_revenue_facts,
    validate_raw_tickets,
)
from starmart.plans.warehouse.star import open_star_schema
from starmart.runtime.scratch import materialize
from starmart.schema.raw import EVENT_FEED, MAINTENANCE, PAYROLL, TICKET, TRIP
from starmart.sources.raw import Source


def skipped_revenue_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lists each ticket that produces no revenue fact, with the reason.

    For `same_instant`, `kept_trip_id` identifies the ticket retained by deduplication.
    """
    validated = validate_raw_tickets(Source(spark, source_dir)).withColumnRenamed(
        "amount", "fare"
    )
    tickets = materialize(
        validated.select("passenger_id", "trip_id", "paid_at", "fare", "reason")
    )
    valid_tickets = tickets.filter(col("reason").isNull())
    duplicate_keys = aggregate_by_key(
        valid_tickets,
        PURCHASE_KEY,
        F.min("trip_id").alias("kept_trip_id"),
        F.max("trip_id").alias("highest"),
    ).filter("kept_trip_id < highest")
    dropped_duplicates = (
        valid_tickets.join(duplicate_keys.drop("highest"), list(PURCHASE_KEY))
        .filter("trip_id > kept_trip_id")
        .withColumn("reason", lit("same_instant"))
    )
    return union_all(
        [tickets.filter(col("reason").isNotNull()), dropped_duplicates]
    ).distinct()


def skipped_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lists each repair and payment that produces no expense fact, and any row kept instead."""
    expenses = get_all_expenses(Source(spark, source_dir))
    expense_cols = ("expense_type", "source_id", "amount")
    orphans = expenses.filter("NOT has_parent").select(
        *expense_cols, lit("unknown_parent").alias("reason")
    )

    valid_expenses = expenses.filter("has_parent")
    sort_key = struct(*EXPENSE_DEDUP_ORDER, "expense_type")
    key_stats = aggregate_by_key(
        valid_expenses,
        EXPENSE_KEY,
        F.min(sort_key).alias("kept"),
        count("*").alias("n"),
    )
    dropped_duplicates = (
        valid_expenses.join(key_stats.filter("n > 1"), list(EXPENSE_KEY))
        .filter(sort_key != col("kept"))
        .select(
            *expense_cols,
            lit("key_clash").alias("reason"),
            col("kept.expense_type").alias("kept_type"),
            col("kept.source_id").alias("kept_id"),
        )
    )
    return union_all([orphans, dropped_duplicates])


def recording_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports how late rows reach the central store, to tell when a month can safely be closed.

    For each table and month of occurrence, counts the rows recorded after month end. Tickets are
    deduplicated first.
    """
    source = Source(spark, source_dir)
    source = source.replacing(TICKET, source[TICKET].distinct())
    record_dates = union_all(
        source[spec].select(
            lit(spec.name).alias("source_table"),
            cast_to_date(CALENDAR_COLUMNS[spec]).alias("day"),
            "recorded_on",
        )
        for spec in (TICKET, MAINTENANCE, PAYROLL)
    )
    return record_dates.groupBy(
        "source_table", truncate_to_month("day").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("recorded_on") > last_day("day")).alias("n_after_month_end"),
        F.max(datediff("recorded_on", "day")).alias("max_days_late"),
        F.max("recorded_on").alias("last_recorded_on"),
    )


def events_listed_too_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finds the revenue that daily loads store without an event because the event arrived late.

    Among tickets with the same key, daily loads keep the one recorded first. They never update an
    existing fact, so only `correct_revenue` or a rebuild links this revenue to its event.
    """
    source = Source(spark, source_dir)
    listings = get_valid_events(source[EVENT_FEED]).withColumnRenamed(
        "recorded_on", "listed_on"
    )
    events = first_per_key(listings, EVENT_JOIN_KEY, ["listed_on", "line_no"])
    events = materialize(events.withColumn("event_id", col("line_no")))
    return (
        build_revenue_facts(source, events, FIRST_RECORDED_ORDER)
        .groupBy("event_id", "recorded_on")
        .agg(count("*").alias("n_tickets"), F.sum("amount").alias("amount"))
        .join(events.withColumnRenamed("name", "event_name"), "event_id")
        .filter("recorded_on < listed_on")
        .groupBy("line_no", "event_name", "listed_on")
        .agg(F.sum("n_tickets").alias("n_tickets"), total("amount").alias("revenue"))
    )


def reconcile_source_to_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconciles monthly row counts and amounts between each source table and its facts.

    Facts are read from `warehouse_dir` if given, and otherwise computed from the source.
    """
    source = Source(spark, source_dir)
    star = open_star_schema(spark, warehouse_dir or source_dir)

    def select_amounts(
        df: DataFrame, table_name: str | Column, date_col: str, amount: ColumnOrName
    ) -> DataFrame:
        columns = lit(table_name), truncate_to_month(date_col), as_column(amount)
        return df.select(*columns).toDF("source_table", "month", "amount")

    fares = get_purchases(source).join(source[TRIP], "trip_id", "left")
    source_dfs = [
        select_amounts(fares, TICKET.name, "paid_at", "fare"),
        select_amounts(
            source[MAINTENANCE], MAINTENANCE.name, "service_date", to_money("cost")
        ),
        select_amounts(source[PAYROLL], PAYROLL.name, "pay_date", to_money("amount")),
    ]
    source_table = when(
        col("expense_type") == REPAIR_EXPENSE_TYPE, MAINTENANCE.name
    ).otherwise(PAYROLL.name)
    fact_dfs = [
        select_amounts(star.revenue(), TICKET.name, "full_date", "amount"),
        select_amounts(star.expenses(), source_table, "full_date", "amount"),
    ]
    is_fact = col("is_fact").isNotNull()
    amount = col("amount")
    return (
        union_all([*source_dfs, union_all(fact_dfs).withColumn("is_fact", lit(True))])
        .groupBy("source_table", "month")
        .agg(
            count_if(~is_fact).alias("source_rows"),
            total(when(~is_fact, amount)).alias("source_amount"),
            count_if(is_fact).alias("loaded_rows"),
            total(when(is_fact, amount)).alias("loaded_amount"),
        )
        .withColumn(
            "lost_amount", cast_money_total(col("source_amount") - col("loaded_amount"))
        )
    )
