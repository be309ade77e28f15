"""Loads the operational store from the raw tables, enforcing all schema constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rtrim, when

from starmart.operators.constraints import (
    any_null,
    any_of,
    any_too_long,
    raise_on_violations,
    find_unique_key_violations,
)
from starmart.operators.keys import flag_existing_keys, aggregate_by_key, union_all
from starmart.runtime.scratch import materialized
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import EMPLOYEE, OPERATIONAL_TABLES, OPERATIONAL_TIERS
from starmart.schema.table import REASON_FIELD, Field, TableSpec
from starmart.sources.raw import STAFF_FLAGS, Source
from starmart.sources.store import Store


def get_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Returns a table's quarantine spec. Identical rejected rows are merged, counted in `n_rows`."""
    return spec.side_table(REASON_FIELD, Field("n_rows", "bigint"))


def _validate_rows(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Adds `reason`, the first constraint a row violates, and `n_rows`, its number of copies."""
    has_single_column_key = len(spec.primary_key) == 1
    if has_single_column_key:
        df = df.withColumn("n_rows", lit(1))
    else:
        df = df.groupBy(*spec.columns).agg(count("*").alias("n_rows"))

    for column, parent in spec.parents.items():
        df = flag_existing_keys(df, column, store.ids(parent), f"known_{column}")
    df = df.withColumn(
        "reason",
        when(any_null(spec.required), "missing_value")
        .when(any_too_long(spec.max_lengths), "too_long")
        .when(
            any_of(~col(f"known_{column}") for column in spec.parents), "unknown_parent"
        ),
    )

    for column in spec.unique:
        df = _reject_duplicates(df, column, spec.id_column)
    return df.select(*spec.columns, "reason", "n_rows")


def _reject_duplicates(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Flags all but the lowest id among valid rows that share `column`, ignoring trailing spaces."""
    keyed_df = df.withColumn("value", rtrim(column))
    valid_df = keyed_df.filter(col("reason").isNull())
    min_ids = aggregate_by_key(valid_df, ["value"], F.min(id_column).alias("owner"))
    reason = coalesce("reason", when(col(id_column) != col("owner"), "duplicate_key"))
    return (
        keyed_df.join(min_ids, "value", "left")
        .withColumn("reason", reason)
        .select(df.columns)
    )


def _load_table(store: Store, source: Source, spec: TableSpec) -> None:
    if spec in STAFF_FLAGS:
        store.table(spec).append(store[EMPLOYEE].filter(STAFF_FLAGS[spec]))
        return
    is_valid = col("reason").isNull()
    rejection_columns = {
        "n_rows": col("n_rows") - is_valid.cast("int"),
        "reason": coalesce("reason", lit("duplicate_key")),
    }
    with materialized(_validate_rows(store, spec, source[spec])) as validated_df:
        rejected_df = validated_df.withColumns(rejection_columns).filter("n_rows > 0")
        run_concurrently(
            store.spark,
            lambda: store.table(spec).append(validated_df.filter(is_valid)),
            lambda: store.quarantine.table(get_quarantine_spec(spec)).append(
                rejected_df
            ),
        )


def load_operational_store(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recreates the operational tables and loads the raw rows that satisfy every constraint.

    Parent tables load first, so rejections cascade to child rows, which are also quarantined. Rows
    that share a plate or tax id are deduplicated by keeping the lowest id. Values are not cleaned.
    A table missing from the source stays empty and is not reported.
    """
    if store_dir == source_dir:
        raise ValueError("the store is recreated first, so it cannot be its own source")
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "operational")
    available_specs = source.present(OPERATIONAL_TABLES)
    store.recreate(OPERATIONAL_TABLES)
    for tier in OPERATIONAL_TIERS:
        specs_to_load = [
            spec for spec in tier if spec in available_specs or spec in STAFF_FLAGS
        ]
        run_concurrently(
            spark,
            *(partial(_load_table, store, source, spec) for spec in specs_to_load),
        )
    # Conflicting rows with the same primary key are an upstream error that cannot be resolved here.
    raise_on_violations(
        find_unique_key_violations(spec, store[spec], spec.primary_key)
        for spec in available_specs
    )

    def summarize_load(spec: TableSpec) -> DataFrame:
        rejected_count = store.quarantine[get_quarantine_spec(spec)].select(
            coalesce(F.sum("n_rows"), lit(0))
        )
        summary_columns = lit(spec.name).alias("table_name"), count("*").alias(
            "n_loaded"
        )
        return (
            store[spec]
            .agg(*summary_columns)
            .withColumn("n_rejected", rejected_count.scalar())
        )

    return union_all(map(summarize_load, available_specs))
