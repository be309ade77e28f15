"""Streaming loads for the two fact tables. On a key conflict, the earliest recorded row is kept.

Each micro-batch uses the same insert-if-absent loads as a batch run, so replaying a batch is
idempotent and a stream can continue from a warehouse that was built in batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.dimensions import insert_missing_dates, get_calendar_keys
from starmart.plans.warehouse.expenses import (
    EXPENSE_KEY,
    EXPENSE_DEDUP_ORDER,
    load_expense_dimensions,
    insert_new_expenses,
    get_all_expenses,
)
from starmart.plans.warehouse.revenue import (
    FIRST_RECORDED_ORDER,
    PURCHASE_KEY,
    add_revenue,
    load_revenue_dimensions,
    build_ticket_parent_keys,
    build_warehouse_trip_lookup,
    with_event_name,
    with_paid_at,
)
from starmart.runtime.scratch import staged
from starmart.schema.raw import MAINTENANCE, PAYROLL, TICKET, TRIP
from starmart.schema.star import DIM_CALENDAR, DIM_PASSENGER, FACT_EXPENSE, FACT_REVENUE
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.streaming.inbox import BATCH_BYTES, MicroBatch, Stream


def stream_fact_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream tickets into the revenue fact table. All other tables are read from the source."""
    source = Source(spark, source_dir)
    warehouse = Store.at(spark, warehouse_dir)
    fact_table = warehouse.table(FACT_REVENUE)
    insert_missing_dates(warehouse, source, [TRIP])
    load_revenue_dimensions(warehouse, source)

    def process_batch(batch: MicroBatch) -> None:
        batch_source = source.replacing(TICKET, batch[TICKET])
        # Spark applies no predicate pushdown or column pruning to a micro-batch, so each load step
        # would decode it in full again. The disk cache holds one batch and uses no task memory.
        tickets = batch_source[TICKET].persist(StorageLevel.DISK_ONLY)
        try:
            insert_missing_dates(warehouse, batch_source, [TICKET])
            add_revenue(
                warehouse, batch_source, FIRST_RECORDED_ORDER, trip_lookup, parent_keys
            )
        finally:
            tickets.unpersist()

    with staged(build_warehouse_trip_lookup(warehouse, source[TRIP])) as trip_lookup:
        parent_keys = build_ticket_parent_keys(trip_lookup, warehouse[DIM_PASSENGER])
        Stream("revenue", [TICKET], warehouse, batch_bytes).run(
            process_batch, source, inbox_dir
        )
    enriched_df = with_event_name(with_paid_at(fact_table.read(), warehouse), warehouse)
    return enriched_df.select(
        *PURCHASE_KEY, "origin_id", "destination_id", "amount", "event_name"
    )


def stream_fact_expense(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream maintenance and payroll into the expense fact table. Dimensions come from the source."""
    source = Source(spark, source_dir)
    warehouse = Store.at(spark, warehouse_dir)
    fact_table = warehouse.table(FACT_EXPENSE)
    warehouse.table(DIM_CALENDAR)
    load_expense_dimensions(warehouse, source)

    def process_batch(batch: MicroBatch) -> None:
        batch_source = source.replacing(MAINTENANCE, batch[MAINTENANCE])
        batch_source = batch_source.replacing(PAYROLL, batch[PAYROLL])
        insert_missing_dates(warehouse, batch_source, [MAINTENANCE, PAYROLL])
        insert_new_expenses(
            warehouse,
            get_all_expenses(batch_source),
            order=("recorded_on", *EXPENSE_DEDUP_ORDER),
        )

    Stream("expenses", [MAINTENANCE, PAYROLL], warehouse, batch_bytes).run(
        process_batch, source, inbox_dir
    )
    enriched_df = fact_table.read().join(get_calendar_keys(warehouse), "calendar_id")
    return enriched_df.select(*EXPENSE_KEY, "expense_type", "amount")
