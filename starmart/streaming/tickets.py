"""Tables maintained from the ticket stream: purchases, hourly sales and purchase sessions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.dates import hour_of, truncate_to_month
from starmart.functions.money import MONEY_TOTAL_TYPE, total
from starmart.operators.intervals import merge_sessions
from starmart.operators.keys import (
    IdSet,
    deduplicate_mostly_unique,
    aggregate_by_key,
    union_all,
)
from starmart.plans.tickets import get_trips_with_destination
from starmart.runtime.scratch import materialize, release, staged
from starmart.schema.raw import TICKET
from starmart.schema.table import ID, TEXT, TIMESTAMP, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import MergeOnReadTable, Table, collect_distinct_months
from starmart.streaming.inbox import BATCH_BYTES, MicroBatch, Stream

TICKET_LEDGER = replace(TICKET, by_month=True)

HOURLY_SALES = TableSpec(
    "hourly_sales",
    primary_key=("hour_start", "state"),
    fields=(
        Field("hour_start", TIMESTAMP),
        Field("state", TEXT),
        Field("n_tickets", "bigint"),
        Field("takings", MONEY_TOTAL_TYPE),
    ),
    by_month=True,
)

# Sessions are partitioned by the month in which they end.
PURCHASE_SESSION = TableSpec(
    "purchase_session",
    primary_key=("passenger_id", "first_paid_at"),
    fields=(
        Field("passenger_id", ID),
        Field("first_paid_at", TIMESTAMP),
        Field("last_paid_at", TIMESTAMP),
        Field("n_tickets", "bigint"),
    ),
    by_month=True,
)


def filter_new_rows(ledger: Table, df: DataFrame, time_col: str) -> DataFrame:
    """Return deduplicated rows not yet in the ledger, with a `month` column from `time_col`.

    Duplicates share the same `time_col` value, so only the month partitions in `df` are scanned.
    """
    key = ledger.spec.primary_key
    existing_df = (
        ledger.rivals_of(df.select(*key), df.select(time_col))
        if ledger.last_load
        else None
    )
    deduplicated_df = deduplicate_mostly_unique(df, key, [time_col], existing_df)
    return deduplicated_df.withColumn("month", truncate_to_month(time_col))


def stream_ticket_ingest(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Store each purchase exactly once, no matter how late a duplicate arrives."""
    store = Store.at(spark, store_dir, "tickets")
    ledger = store.table(TICKET_LEDGER)

    def process_batch(batch: MicroBatch) -> None:
        ledger.append(filter_new_rows(ledger, batch[TICKET], "paid_at"))

    Stream("ingest", [TICKET], store, batch_bytes).run(
        process_batch, Source(spark, source_dir), inbox_dir
    )
    return ledger.read().select("passenger_id", "trip_id", "paid_at", "recorded_on")


def stream_hourly_sales(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ticket counts and revenue per hour and destination state, including late data.

    A month partition has one row per hour and state at any sales volume, so it is overwritten in full.
    """
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "sales")
    stream = Stream("hourly_sales", [TICKET], store, batch_bytes)
    ledger = stream.memory.table(TICKET_LEDGER)
    hourly_sales = store.monthly_table(HOURLY_SALES)
    trips = materialize(
        get_trips_with_destination(source).select("trip_id", "state", "fare")
    )

    def process_batch(batch: MicroBatch) -> None:
        # Tickets are committed to the ledger only after their sales have been written.
        with ledger.appending(
            filter_new_rows(ledger, batch[TICKET], "paid_at")
        ) as tickets:
            sales = tickets.join(trips, "trip_id").select(
                hour_of("paid_at").alias("hour_start"),
                "state",
                lit(1).alias("n_tickets"),
                col("fare").alias("takings"),
            )
            updated_df = (
                union_all(
                    [
                        hourly_sales.read(
                            collect_distinct_months(tickets.select("paid_at"))
                        ),
                        sales,
                    ]
                )
                .groupBy(*HOURLY_SALES.primary_key)
                .agg(
                    F.sum("n_tickets").alias("n_tickets"),
                    total("takings").alias("takings"),
                )
                .withColumn("month", truncate_to_month("hour_start"))
            )
            hourly_sales.replace_months(updated_df, change_id=batch.id)

    stream.run(process_batch, source, inbox_dir)
    release(trips)
    return store[HOURLY_SALES]


def _find_adjacent_sessions(
    sessions: DataFrame, tickets: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that the new tickets could extend or merge."""
    lower_bounds = aggregate_by_key(
        tickets, ["passenger_id"], (F.min("paid_at") - gap).alias("reach")
    )
    first_month = tickets.select(truncate_to_month(F.min("paid_at") - gap)).scalar()
    recent_sessions = sessions.filter(col("month") >= first_month)
    buyer_ids = IdSet(tickets.select("passenger_id"))
    buyer_sessions = buyer_ids.flag(
        recent_sessions, "passenger_id", "has_bought"
    ).filter("has_bought")
    return buyer_sessions.join(lower_bounds, "passenger_id").filter(
        "last_paid_at >= reach"
    )


def _merge_tickets_into_sessions(
    sessions: DataFrame, tickets: DataFrame, gap: timedelta
) -> DataFrame:
    ticket_intervals = tickets.selectExpr(
        "passenger_id", "paid_at AS first", "paid_at AS last", "1 AS n"
    )
    intervals = union_all([sessions.toDF(*ticket_intervals.columns), ticket_intervals])
    return merge_sessions(intervals, ["passenger_id"], gap).toDF(
        *PURCHASE_SESSION.columns
    )


def stream_purchase_sessions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each passenger's purchases, so that legs bought together count as one sale.

    A late-arriving ticket may extend a stored session or merge two sessions into one.
    """
    store = Store.at(spark, store_dir, "sessions")
    stream = Stream("sessions", [TICKET], store, batch_bytes)
    ledger = stream.memory.table(TICKET_LEDGER)
    sessions = MergeOnReadTable(store.folder, PURCHASE_SESSION, "last_paid_at")
    gap = timedelta(minutes=gap_minutes)

    def process_batch(batch: MicroBatch) -> None:
        with (
            ledger.appending(
                filter_new_rows(ledger, batch[TICKET], "paid_at")
            ) as tickets,
            staged(
                sessions.read(lambda df: _find_adjacent_sessions(df, tickets, gap))
            ) as old_df,
        ):
            sessions.revise(
                old_df, _merge_tickets_into_sessions(old_df, tickets, gap), batch.id
            )
        sessions.compact()

    stream.run(process_batch, Source(spark, source_dir), inbox_dir)
    return sessions.read()
