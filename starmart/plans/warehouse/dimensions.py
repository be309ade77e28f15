"""Loads the calendar, the payment methods and the four dimensions copied from source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import day, month, quarter, row_number, year

from starmart.functions.dates import cast_to_date, weekday_name
from starmart.operators.keys import next_id, union_all
from starmart.schema.raw import (
    ADDRESS,
    EMPLOYEE,
    MAINTENANCE,
    PASSENGER,
    PAYROLL,
    TICKET,
    TRIP,
    VEHICLE,
)
from starmart.schema.star import (
    DIM_CALENDAR,
    DIM_EMPLOYEE,
    DIM_LOCATION,
    DIM_PASSENGER,
    DIM_PAYMENT_METHOD,
    DIM_VEHICLE,
)
from starmart.schema.table import TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import Table, create_literal_df

DIMENSION_SOURCES = {
    DIM_EMPLOYEE: EMPLOYEE,
    DIM_VEHICLE: VEHICLE,
    DIM_PASSENGER: PASSENGER,
    DIM_LOCATION: ADDRESS,
}

# Source columns that populate the calendar dimension. Trip end times and event dates are excluded.
CALENDAR_COLUMNS = {
    MAINTENANCE: "service_date",
    PAYROLL: "pay_date",
    TICKET: "paid_at",
    TRIP: "starts_at",
}

# Payment methods in id order, starting at 1.
PAYMENT_METHODS = (
    "Dinheiro",
    "Cartão Débito",
    "Cartão Crédito",
    "PIX",
    "App Pagamento",
)
CASH_PAYMENT_METHOD_ID = 1


def members(source: Source, dimension: TableSpec) -> DataFrame:
    """Selects a dimension's columns from its source table, leaving the values unchanged."""
    source_spec = DIMENSION_SOURCES[dimension]
    df = source[source_spec].withColumnRenamed(
        source_spec.id_column, dimension.id_column
    )
    return df.select(dimension.columns)


def insert_new_members(warehouse: Store, source: Source, dimension: TableSpec) -> Table:
    """Inserts dimension members with a new id. Changes to existing members are ignored."""
    table = warehouse.table(dimension)
    table.append(table.absent_by_id(members(source, dimension), dimension.id_column))
    return table


def insert_payment_methods(warehouse: Store) -> Table:
    """Inserts any predefined payment methods that are missing from the dimension."""
    table = warehouse.table(DIM_PAYMENT_METHOD)
    methods = create_literal_df(
        warehouse.spark, table.spec, list(enumerate(PAYMENT_METHODS, start=1))
    )
    table.append(table.absent(methods, ["payment_method"]).hint("rebalance"))
    return table


def insert_missing_dates(
    warehouse: Store,
    source: Source,
    tables: Iterable[TableSpec] = tuple(CALENDAR_COLUMNS),
) -> Table:
    """Inserts new dates from `tables` into the calendar, with ids following the current maximum."""
    calendar = warehouse.table(DIM_CALENDAR)
    dates = union_all(
        source[spec].select(cast_to_date(CALENDAR_COLUMNS[spec]).alias("full_date"))
        for spec in tables
    )
    new_dates = calendar.absent(dates.dropna().distinct(), ["full_date"])
    # The unpartitioned window is safe: it has one row per day, regardless of table size.
    id_offset = row_number().over(Window.orderBy("full_date")) - 1
    calendar.append(
        new_dates.select(
            (next_id(calendar.read(), "calendar_id") + id_offset).alias("calendar_id"),
            "full_date",
            weekday_name("full_date").alias("weekday"),
            day("full_date").alias("day"),
            month("full_date").alias("month"),
            quarter("full_date").alias("quarter"),
            year("full_date").alias("year"),
        )
    )
    return calendar


def get_calendar_keys(warehouse: Store) -> DataFrame:
    """Returns the lookup table between `calendar_id` and `full_date`."""
    return warehouse[DIM_CALENDAR].select("calendar_id", "full_date")


def load_dim_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the calendar dimension with every repair, payroll, purchase and departure date."""
    return insert_missing_dates(
        Store.at(spark, warehouse_dir), Source(spark, source_dir)
    ).read()


def load_dim_employee(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the employee dimension, excluding salaries."""
    return _load_dimension(spark, source_dir, warehouse_dir, DIM_EMPLOYEE)


def load_dim_vehicle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the vehicle dimension without normalizing types or plates."""
    return _load_dimension(spark, source_dir, warehouse_dir, DIM_VEHICLE)


def load_dim_passenger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the passenger dimension, excluding birth dates."""
    return _load_dimension(spark, source_dir, warehouse_dir, DIM_PASSENGER)


def load_dim_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the location dimension, a role-playing dimension for origin and destination."""
    return _load_dimension(spark, source_dir, warehouse_dir, DIM_LOCATION)


def _load_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: TableSpec,
) -> DataFrame:
    return insert_new_members(
        Store.at(spark, warehouse_dir), Source(spark, source_dir), dimension
    ).read()
