"""Streaming ingestion of events from scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.operators.keys import probably_among, union_all
from starmart.plans.events.scrape import filter_valid_cards, quarantine_invalid_cards
from starmart.runtime.scratch import materialized
from starmart.schema.raw import EVENT_PAGE
from starmart.schema.table import DATE, ID, TEXT, Field, TableSpec
from starmart.sources.cards import extract_cards
from starmart.sources.feed import FEED_COLUMNS
from starmart.sources.raw import Source
from starmart.sources.store import Store
from starmart.sources.tables import MergeOnReadTable, collect_distinct_months
from starmart.streaming.inbox import BATCH_BYTES, MicroBatch, Stream

PAGE_LEDGER = TableSpec(
    "page", primary_key=("page_id",), fields=(Field("page_id", ID),)
)

LISTED_EVENT = TableSpec(
    "listed_event",
    primary_key=FEED_COLUMNS,
    fields=(
        Field("event_date", DATE),
        Field("event_name", TEXT),
        Field("city", TEXT),
        Field("state", TEXT),
        Field("category", TEXT),
        Field("n_cards", "bigint"),
        Field("first_page_id", ID),
    ),
    by_month=True,
)


def _upsert_listed_events(
    events: MergeOnReadTable, cards: DataFrame, change_id: str
) -> None:
    updates_df = cards.selectExpr(
        *FEED_COLUMNS, "1 AS n_cards", "page_id AS first_page_id"
    )
    months = collect_distinct_months(updates_df.select("event_date"))
    n_updates = updates_df.count()

    def filter_candidate_matches(stored_df: DataFrame) -> DataFrame:
        pruned_df = stored_df.filter(col("month").isin(months))
        return probably_among(pruned_df, updates_df.select(*FEED_COLUMNS), n_updates)

    agg_exprs = F.sum("n_cards").alias("n_cards"), F.min("first_page_id").alias(
        "first_page_id"
    )
    with materialized(events.read(filter_candidate_matches)) as old_df:
        events.revise(
            old_df,
            union_all([old_df, updates_df]).groupBy(*FEED_COLUMNS).agg(*agg_exprs),
            change_id,
        )


def stream_event_pages(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of distinct events, each with its card count and first page ID."""
    store = Store.at(spark, store_dir, "events")
    stream = Stream("pages", [EVENT_PAGE], store, batch_bytes)
    ledger = stream.memory.table(PAGE_LEDGER)
    events = MergeOnReadTable(store.folder, LISTED_EVENT, "event_date")

    def process_batch(batch: MicroBatch) -> None:
        new_pages = ledger.absent(batch[EVENT_PAGE])
        with materialized(extract_cards(new_pages).distinct()) as cards:
            quarantine_invalid_cards(store, cards)
            _upsert_listed_events(events, filter_valid_cards(cards), batch.id)
        ledger.append(new_pages.select("page_id").distinct())
        events.compact()

    stream.run(process_batch, Source(spark, source_dir), inbox_dir)
    return events.read()
