"""Read-only data-quality reports on the raw tables, listing the issues a load would encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.functions.text import normalize_plate, normalize_tax_id
from starmart.operators import constraints
from starmart.operators.keys import aggregate_by_key, union_all
from starmart.schema.raw import (
    EVENT_FEED,
    OPERATIONAL_TABLES,
    PASSENGER,
    PASSENGER_SIGNUP,
    TICKET,
)
from starmart.schema.table import TableSpec
from starmart.sources.raw import Source

NORMALIZERS = {"plate": normalize_plate, "tax_id": normalize_tax_id}

# Metadata columns added at ingestion, as opposed to those that the producer must populate.
INGESTION_COLUMNS = ("signup_id", "batch_id", "line_no", "recorded_on")


def _get_available_tables(source: Source, *extra_specs: TableSpec) -> list[TableSpec]:
    return source.present((*OPERATIONAL_TABLES, *extra_specs))


def _add_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports duplicate and null primary keys. Signups are checked on the passenger table's key."""
    source = Source(spark, source_dir)
    primary_keys = {spec: spec.primary_key for spec in _get_available_tables(source)}
    if PASSENGER_SIGNUP in source:
        primary_keys[PASSENGER_SIGNUP] = PASSENGER.primary_key
    return union_all(
        _add_labels(
            constraints.find_primary_key_violations(source[spec], key),
            table_name=spec.name,
        )
        for spec, key in primary_keys.items()
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports duplicate plates and tax ids within each table, by exact match."""
    source = Source(spark, source_dir)
    return union_all(
        _add_labels(
            constraints.find_duplicate_values(source[spec], column, spec.id_column),
            table_name=spec.name,
            column_name=column,
        )
        for spec in _get_available_tables(source, PASSENGER_SIGNUP)
        for column in spec.unique
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports foreign keys with no parent row. A trip's driver must be flagged as a driver."""
    source = Source(spark, source_dir)
    specs_by_name = {spec.name: spec for spec in OPERATIONAL_TABLES}

    def select_ids(table_name: str) -> DataFrame:
        return source[specs_by_name[table_name]].select(
            specs_by_name[table_name].id_column
        )

    return union_all(
        _add_labels(
            constraints.find_missing_parent_ids(
                source[spec], column, select_ids(parent)
            ),
            table_name=spec.name,
            column_name=column,
        )
        for spec in _get_available_tables(source)
        for column, parent in spec.parents.items()
    )


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts nulls and empty strings in the required columns of signups, events and tickets."""
    source = Source(spark, source_dir)

    def profile_table(spec: TableSpec) -> DataFrame:
        columns = [
            column for column in spec.required if column not in INGESTION_COLUMNS
        ]
        return _add_labels(
            constraints.count_missing_values(source[spec], columns),
            table_name=spec.name,
        )

    profiles = union_all(map(profile_table, (PASSENGER_SIGNUP, EVENT_FEED, TICKET)))
    return profiles.withColumn("passed", col("n_null") == 0)


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports strings that exceed their column's maximum length, ignoring trailing spaces."""
    source = Source(spark, source_dir)
    return union_all(
        constraints.find_overlong_values(source[spec], spec)
        for spec in _get_available_tables(source, PASSENGER_SIGNUP, EVENT_FEED)
        if spec.max_lengths
    )


def normalize_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalizes plates and tax ids, and counts the rows that share each normalized value."""
    source = Source(spark, source_dir)

    def normalize_column(spec: TableSpec, column: str) -> DataFrame:
        clean_value = NORMALIZERS[column](column)
        return source[spec].select(
            lit(spec.name).alias("table_name"),
            col(spec.id_column).alias("row_id"),
            clean_value.alias("clean_value"),
            (~clean_value.eqNullSafe(col(column))).alias("changed"),
        )

    specs = _get_available_tables(source, PASSENGER_SIGNUP)
    normalized = union_all(
        normalize_column(spec, column) for spec in specs for column in spec.unique
    )
    key = ["table_name", "clean_value"]
    duplicates = aggregate_by_key(normalized, key, count("*").alias("n")).filter(
        "n > 1"
    )
    n_sharing = coalesce("n", col("clean_value").isNotNull().cast("bigint"))
    return normalized.join(duplicates, key, "left").select(
        *normalized.columns, n_sharing.alias("n_sharing")
    )
