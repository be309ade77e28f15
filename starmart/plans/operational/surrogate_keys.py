"""Dense surrogate keys for tickets, the largest table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keys import first_per_key, next_id
from starmart.operators.ordering import add_row_numbers
from starmart.plans.warehouse.catch_up import DEFAULT_CUTOFF, load_twice
from starmart.schema.raw import TICKET
from starmart.schema.table import ID, Field, TableSpec
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import Table

KEYED_TICKET = TableSpec(
    "keyed_ticket", ("ticket_key",), (Field("ticket_key", ID), *TICKET.fields)
)


def add_keyed_tickets(store: Store, source: Source) -> Table:
    """Appends new tickets, assigning keys in `paid_at` order after the highest existing key."""
    table = store.table(KEYED_TICKET)
    tickets = first_per_key(source[TICKET], TICKET.primary_key, ["recorded_on"])
    new_tickets = table.absent(tickets, TICKET.primary_key)
    start_key = next_id(table.read(), "ticket_key")
    table.append(
        add_row_numbers(
            new_tickets, ["paid_at", *TICKET.primary_key], "ticket_key", start_key
        )
    )
    return table


def assign_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Assigns consecutive keys to tickets: first those recorded before `cutoff`, then the rest."""
    source = Source(spark, source_dir)
    store = Store.at(spark, store_dir, "tickets")
    keyed_tickets = load_twice(add_keyed_tickets, store, source, cutoff)
    return keyed_tickets.select(*TICKET.primary_key, "load_run", "ticket_key")
