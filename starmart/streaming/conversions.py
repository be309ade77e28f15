"""Stream-stream join of trip suggestions and tickets to detect conversions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from starmart.functions.dates import truncate_to_month
from starmart.operators.keys import probably_among, union_all
from starmart.plans.tickets import get_requested_stops, get_served_stops
from starmart.runtime.scratch import materialized
from starmart.schema.raw import TICKET, TRIP, TRIP_SUGGESTION
from starmart.schema.table import ID, TIMESTAMP, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import collect_distinct_months
from starmart.streaming.inbox import BATCH_BYTES, MicroBatch, Stream
from starmart.streaming.tickets import TICKET_LEDGER, filter_new_rows

CONVERSION_WINDOW = timedelta(days=7)

SUGGESTION_LEDGER = replace(TRIP_SUGGESTION, by_month=True)

CONVERSION = TableSpec(
    "suggestion_conversion",
    primary_key=("passenger_id", "address_id", "trip_id"),
    fields=(
        Field("passenger_id", ID),
        Field("address_id", ID),
        Field("trip_id", ID),
        Field("suggested_at", TIMESTAMP),
        Field("paid_at", TIMESTAMP),
    ),
    by_month=True,
)


def _match_suggestions_to_tickets(
    suggestions_df: DataFrame, tickets_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Join suggestions to tickets for the same passenger and stop within the conversion window.

    A passenger suggests a stop only once, so each ticket matches at most two suggestions.
    """
    candidate_tickets_df = probably_among(
        tickets_df, suggestions_df.select("passenger_id"), suggestions_df.count()
    )
    served_stops_df = get_served_stops(candidate_tickets_df.join(trips_df, "trip_id"))
    suggested_at = col("suggested_at")
    return (
        served_stops_df.join(
            get_requested_stops(suggestions_df),
            ["passenger_id", "address_id", "endpoint"],
        )
        .filter(col("paid_at").between(suggested_at, suggested_at + CONVERSION_WINDOW))
        .select(*CONVERSION.columns, truncate_to_month("paid_at").alias("month"))
    )


def _get_window_bounds(df: DataFrame, time_column: str, window: timedelta) -> DataFrame:
    """Return the start and end of each row's time window.

    The window is shorter than a month, so its bounds cover every month it overlaps.
    """
    return df.select(
        explode(array(time_column, col(time_column) + window)).alias("moment")
    )


def stream_suggestion_conversions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match each suggested stop to the tickets that its passenger buys for it within a week.

    Either side may arrive first, with any delay, so new rows from each stream are joined against
    the other stream's full history.
    """
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "conversions")
    stream = Stream("conversions", [TRIP_SUGGESTION, TICKET], store, batch_bytes)
    ticket_state = stream.memory.table(TICKET_LEDGER)
    suggestion_state = stream.memory.table(SUGGESTION_LEDGER)
    conversions_table = store.table(CONVERSION)
    trips_df = source[TRIP]

    def process_batch(batch: MicroBatch) -> None:
        new_suggestions_df = filter_new_rows(
            suggestion_state, batch[TRIP_SUGGESTION], "suggested_at"
        )
        with (
            suggestion_state.appending(new_suggestions_df) as suggestions_df,
            ticket_state.appending(
                filter_new_rows(ticket_state, batch[TICKET], "paid_at")
            ) as tickets_df,
        ):
            suggestion_bounds_df = _get_window_bounds(
                suggestions_df, "suggested_at", CONVERSION_WINDOW
            )
            ticket_bounds_df = _get_window_bounds(
                tickets_df, "paid_at", -CONVERSION_WINDOW
            )
            months = collect_distinct_months(
                union_all([suggestion_bounds_df, ticket_bounds_df])
            )
            match_dfs = [
                _match_suggestions_to_tickets(
                    suggestions_df, ticket_state.read(months), trips_df
                ),
                _match_suggestions_to_tickets(
                    union_all([suggestions_df, suggestion_state.read(months)]),
                    tickets_df,
                    trips_df,
                ),
            ]
            with materialized(union_all(match_dfs)) as conversions_df:
                conversions_table.append_absent(
                    conversions_df, within=conversions_df.select("paid_at")
                )

    stream.run(process_batch, source, inbox_dir)
    return conversions_table.read()
