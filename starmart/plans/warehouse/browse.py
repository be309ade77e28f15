"""Table listing and ad hoc SQL queries for a warehouse or any other table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.store import Store


def list_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lists the tables of a store with their row counts, sorted by name."""
    return Store.at(spark, store_dir).row_counts().orderBy("table_name")


def run_sql(spark: SparkSession, store_dir: str, statement: str) -> DataFrame:
    """Registers each table as a temp view of the same name and runs a Spark SQL query."""
    store = Store.at(spark, store_dir).finished()
    for name in store.table_names():
        store.read(name).createOrReplaceTempView(name)
    return spark.sql(statement)
