"""Validates the event feed and loads the event dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit, struct, when

from starmart.functions import ColumnOrName
from starmart.functions.dates import parse_iso_date
from starmart.functions.text import default_if_empty, all_non_empty
from starmart.operators.constraints import any_of
from starmart.operators.keys import next_id, aggregate_by_key
from starmart.operators.ordering import (
    preceding_sum,
    with_running_columns,
    add_row_numbers,
)
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import EVENT_FEED
from starmart.schema.star import DIM_EVENT
from starmart.schema.table import REASON_FIELD
from starmart.sources.feed import FEED_COLUMNS
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import Table

# Default for events with no category (Portuguese for "not stated").
DEFAULT_CATEGORY = "Não informado"

# Trips join to events on their destination and departure date.
EVENT_JOIN_KEY = ["city", "state", "event_date"]

_EVENT_ATTRIBUTES = [*EVENT_JOIN_KEY, "name", "category"]

REJECTED_FEED_ROW = EVENT_FEED.side_table(REASON_FIELD)


def text_rejection_reason() -> Column:
    """Validates an event's text columns, returning `missing_value`, `too_long` or null if valid."""
    is_too_long = any_of(
        length(name) > limit for name, limit in EVENT_FEED.max_lengths.items()
    )
    has_missing_value = ~all_non_empty("event_name", "city", "state")
    return when(has_missing_value, "missing_value").when(is_too_long, "too_long")


def _feed_rejection_reason() -> Column:
    return when(parse_iso_date("event_date").isNull(), "bad_date").otherwise(
        text_rejection_reason()
    )


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Returns the valid feed rows mapped to the dimension's columns, without deduplicating."""
    return feed.filter(_feed_rejection_reason().isNull()).select(
        "line_no",
        col("event_date").try_cast("date").alias("event_date"),
        col("event_name").alias("name"),
        "city",
        "state",
        default_if_empty("category", DEFAULT_CATEGORY).alias("category"),
        "recorded_on",
    )


def append_events(
    warehouse: Store,
    events: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[ColumnOrName],
) -> Table:
    """Appends events with a new key, assigning ids in `order` after the current maximum."""
    table = warehouse.table(DIM_EVENT)
    start_id = next_id(table.read(), "event_id")
    table.append(
        add_row_numbers(table.absent(events, key_cols), order, "event_id", start_id)
    )
    return table


def ingest_event_feed(warehouse: Store, source: Source) -> Table:
    """Appends the valid feed rows that are not loaded yet and quarantines the invalid ones.

    A row is identified by its line number if the feed's line numbers are stable. Otherwise it is
    identified by its five attributes and its occurrence index among identical rows, and is stored
    with a null line number.
    """
    table = warehouse.table(DIM_EVENT)
    run_concurrently(
        warehouse.spark,
        lambda: _append_valid_rows(table, source),
        lambda: _quarantine_rejected_rows(
            warehouse.quarantine.table(REJECTED_FEED_ROW), source
        ),
    )
    return table


def _append_valid_rows(table: Table, source: Source) -> None:
    new_events = get_valid_events(source[EVENT_FEED])
    existing_events = table.read()
    if source.feed_keeps_its_lines:
        new_events = table.absent_by_id(new_events, "line_no")
        existing_events = existing_events.filter("line_no IS NULL")
    if table.last_load and not existing_events.isEmpty():
        existing_counts = aggregate_by_key(
            existing_events, _EVENT_ATTRIBUTES, count("*").alias("n_stored")
        )
        new_events = (
            with_running_columns(
                new_events,
                _EVENT_ATTRIBUTES,
                ["line_no"],
                n_before=preceding_sum(lit(1)),
            )
            .join(existing_counts, _EVENT_ATTRIBUTES, "left")
            .filter("n_before >= coalesce(n_stored, 0)")
        )
    events_with_ids = add_row_numbers(
        new_events, ["line_no"], "event_id", next_id(table.read(), "event_id")
    )
    line_no = when(lit(source.feed_keeps_its_lines), col("line_no"))
    table.append(events_with_ids.withColumn("line_no", line_no))


def _quarantine_rejected_rows(quarantine: Table, source: Source) -> None:
    rejected = (
        source[EVENT_FEED]
        .withColumn("reason", _feed_rejection_reason())
        .filter("reason IS NOT NULL")
    )
    if source.feed_keeps_its_lines:
        quarantine.append_absent(rejected)
    else:
        join_key = struct(*FEED_COLUMNS).alias("texts")
        existing_keys = quarantine.read().select(join_key)
        quarantine.append(
            rejected.select("*", join_key).join(existing_keys, "texts", "anti")
        )


def load_dim_event(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Loads the event dimension from the feed, assigning ids in feed order."""
    table = ingest_event_feed(Store.at(spark, warehouse_dir), Source(spark, source_dir))
    return table.read().drop("line_no")
