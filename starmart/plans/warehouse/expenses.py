"""Loads the expense fact table, which combines repairs and payroll payments.

Every fact needs both an employee and a vehicle, so repairs are assigned a placeholder employee and
payments a placeholder vehicle. Expenses are deduplicated by date, employee and vehicle, preferring
repairs over payments and then the lowest id; `audit` lists the dropped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, raise_error, when

from starmart.functions.dates import NOON, truncate_to_month
from starmart.functions.money import to_money
from starmart.operators.keys import first_per_key, flag_existing_keys, union_all
from starmart.plans.warehouse.dimensions import (
    insert_missing_dates,
    insert_new_members,
    get_calendar_keys,
)
from starmart.runtime.scratch import staged
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import EMPLOYEE, MAINTENANCE, PAYROLL, VEHICLE
from starmart.schema.star import DIM_EMPLOYEE, DIM_VEHICLE, FACT_EXPENSE
from starmart.schema.table import DATE, ID, MONEY, REASON_FIELD, TEXT, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import Table

# The two expense types, and the fixed description for payroll payments.
REPAIR_EXPENSE_TYPE = "MANUTENCAO"
PAYROLL_EXPENSE_TYPE = "FUNCIONARIO"
PAYROLL_DESCRIPTION = "Pagamento funcionário"

EXPENSE_KEY = ("full_date", "employee_id", "vehicle_id")
EXPENSE_DEDUP_ORDER = ("priority", "source_id")

REJECTED_EXPENSE = TableSpec(
    "expense",
    primary_key=("expense_type", "source_id"),
    fields=(
        Field("expense_type", TEXT),
        Field("source_id", ID),
        Field("full_date", DATE),
        Field("employee_id", ID, required=False),
        Field("vehicle_id", ID, required=False),
        Field("amount", MONEY),
        Field("description", TEXT),
        REASON_FIELD,
    ),
)


def _get_placeholder_id(
    candidates: DataFrame, id_expr: Column, entity_name: str
) -> Column:
    """Returns a placeholder foreign key. Fails only if a valid row needs one and none exists."""
    missing_id_error = raise_error(f"there is no {entity_name} to book expenses to")
    return when(
        col("has_parent"),
        coalesce(candidates.select(id_expr).scalar(), missing_id_error),
    )


def get_repair_expenses(source: Source) -> DataFrame:
    """Maps repairs to expenses of the lowest admin employee id, or else the lowest id overall."""
    min_admin_id = F.min(when(col("is_admin"), col("employee_id")))
    placeholder_id = coalesce(min_admin_id, F.min("employee_id"))
    vehicles = source[VEHICLE].select("vehicle_id")
    return flag_existing_keys(
        source[MAINTENANCE], "vehicle_id", vehicles, "has_parent"
    ).select(
        lit(REPAIR_EXPENSE_TYPE).alias("expense_type"),
        lit(1).alias("priority"),
        col("maintenance_id").alias("source_id"),
        col("service_date").alias("full_date"),
        _get_placeholder_id(source[EMPLOYEE], placeholder_id, "employee").alias(
            "employee_id"
        ),
        "vehicle_id",
        to_money("cost").alias("amount"),
        "description",
        "recorded_on",
        "has_parent",
    )


def get_payroll_expenses(source: Source) -> DataFrame:
    """Maps payroll payments, excluding tax, to expenses of the lowest vehicle id."""
    employees = source[EMPLOYEE].select("employee_id")
    return flag_existing_keys(
        source[PAYROLL], "employee_id", employees, "has_parent"
    ).select(
        lit(PAYROLL_EXPENSE_TYPE).alias("expense_type"),
        lit(2).alias("priority"),
        col("payroll_id").alias("source_id"),
        col("pay_date").alias("full_date"),
        "employee_id",
        _get_placeholder_id(source[VEHICLE], F.min("vehicle_id"), "vehicle").alias(
            "vehicle_id"
        ),
        to_money("amount").alias("amount"),
        lit(PAYROLL_DESCRIPTION).alias("description"),
        "recorded_on",
        "has_parent",
    )


def get_all_expenses(source: Source) -> DataFrame:
    """Unions repairs and payments. `has_parent` flags rows whose vehicle or employee exists."""
    return union_all([get_repair_expenses(source), get_payroll_expenses(source)])


def build_expense_facts(source: Source) -> DataFrame:
    """Builds the facts that loading `source` into an empty warehouse would store."""
    return first_per_key(
        get_all_expenses(source).filter("has_parent"), EXPENSE_KEY, EXPENSE_DEDUP_ORDER
    )


def load_expense_dimensions(warehouse: Store, source: Source) -> None:
    """Loads every dimension of the expense fact except the calendar."""
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_members(warehouse, source, DIM_EMPLOYEE),
        lambda: insert_new_members(warehouse, source, DIM_VEHICLE),
    )


def with_expense_keys(expenses: DataFrame, warehouse: Store) -> DataFrame:
    """Adds the fact table's `calendar_id`, `time_of_day` and `month` columns to each expense."""
    key_cols = {"month": truncate_to_month("full_date"), "time_of_day": lit(NOON)}
    return expenses.withColumns(key_cols).join(
        broadcast(get_calendar_keys(warehouse)), "full_date"
    )


def insert_new_expenses(
    warehouse: Store, expenses: DataFrame, order: Sequence[str] = EXPENSE_DEDUP_ORDER
) -> Table:
    """Inserts the expenses that are not stored yet, keeping the first row per key by `order`.

    The dimensions must already be loaded. Expenses with an unknown parent are quarantined. Repairs
    and payments are validated, deduplicated and written together, but repairs are committed first.
    """
    facts = warehouse.table(FACT_EXPENSE)
    quarantine = warehouse.quarantine.table(REJECTED_EXPENSE)
    with staged(expenses) as staged_expenses:
        candidates = with_expense_keys(staged_expenses.filter("has_parent"), warehouse)
        # Deduplicate on the fact table's key so the join with existing facts reuses the shuffle.
        deduplicated = first_per_key(
            candidates, ["calendar_id", "employee_id", "vehicle_id"], order
        )
        new_facts = facts.absent(
            deduplicated, within=staged_expenses.select("full_date")
        )
        orphans = staged_expenses.filter("NOT has_parent").withColumn(
            "reason", lit("unknown_parent")
        )
        run_concurrently(
            warehouse.spark,
            lambda: facts.append_in_turns(new_facts, "priority"),
            lambda: quarantine.append_absent(orphans),
        )
    return facts


def load_expenses(warehouse: Store, source: Source) -> Table:
    """Loads the expense fact together with all of its dimensions."""
    with warehouse.loading(FACT_EXPENSE.name):
        run_concurrently(
            warehouse.spark,
            lambda: insert_missing_dates(warehouse, source, (MAINTENANCE, PAYROLL)),
            lambda: load_expense_dimensions(warehouse, source),
        )
        return insert_new_expenses(warehouse, get_all_expenses(source))


def load_fact_expense(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the expense fact and returns it with dates in place of calendar keys."""
    warehouse = Store.at(spark, warehouse_dir)
    facts = load_expenses(warehouse, Source(spark, source_dir)).read()
    return facts.join(get_calendar_keys(warehouse), "calendar_id").select(
        *EXPENSE_KEY, "amount", "expense_type", "description", "time_of_day"
    )
