"""Extract events from the stored result pages of an events site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit

from starmart.functions.text import default_if_empty
from starmart.plans.events.feed import clean_feed_rows
from starmart.plans.warehouse.events import (
    DEFAULT_CATEGORY,
    append_events,
    text_rejection_reason,
)
from starmart.runtime.scratch import materialize
from starmart.runtime.session import run_concurrently
from starmart.schema.raw import EVENT_PAGE
from starmart.schema.table import ID, TEXT, Field, TableSpec
from starmart.sources.cards import REJECTED_CARD, extract_cards
from starmart.sources.feed import FEED_COLUMNS, read_feed, write_feed
from starmart.sources.raw import Source
from starmart.sources.store import Store

PAGE_CARD_COUNTS = TableSpec(
    "page_yield",
    primary_key=("page_id",),
    fields=(
        Field("page_id", ID),
        Field("url", TEXT),
        Field("has_body", "boolean"),
        Field("n_cards", "bigint"),
        Field("n_rejected", "bigint"),
    ),
)


class InvalidCardError(Exception):
    """Raised in strict mode when a card cannot be parsed."""


def filter_valid_cards(cards: DataFrame) -> DataFrame:
    return cards.filter(col("reason").isNull())


def filter_invalid_cards(cards: DataFrame) -> DataFrame:
    return cards.filter(col("reason").isNotNull())


def quarantine_invalid_cards(store: Store, cards: DataFrame) -> None:
    quarantine = store.quarantine.table(REJECTED_CARD)
    quarantine.append_absent(filter_invalid_cards(cards))


def _count_cards_by_page(pages: DataFrame, cards: DataFrame) -> DataFrame:
    counts = cards.groupBy("page_id").agg(
        count("*").alias("n_cards"), count("reason").alias("n_rejected")
    )
    page_metadata = pages.select(
        "page_id", "url", col("html").isNotNull().alias("has_body")
    )
    return page_metadata.join(counts, "page_id", "left").fillna(
        {"n_cards": 0, "n_rejected": 0}
    )


def scrape_event_feed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the pages into the CSV feed `<output_dir>/feed` and return the valid cards.

    Invalid cards are quarantined, and per-page card counts are written to an audit table. With
    `strict`, an invalid card fails the job before any output is written.
    """
    output = Store.at(spark, output_dir, "scrape")
    pages = Source(spark, source_dir)[EVENT_PAGE]
    cards = materialize(extract_cards(pages))
    if strict and (
        card := filter_invalid_cards(cards).orderBy("page_id", "card_no").first()
    ):
        raise InvalidCardError(
            f"card {card.card_no} of page {card.page_id}: {card.reason}"
        )

    audit_table = output.audit.table(PAGE_CARD_COUNTS)
    run_concurrently(
        spark,
        lambda: write_feed(filter_valid_cards(cards), output.folder / "feed"),
        lambda: quarantine_invalid_cards(output, cards),
        lambda: audit_table.append_absent(_count_cards_by_page(pages, cards)),
    )
    return filter_valid_cards(cards).select("page_id", "card_no", *FEED_COLUMNS)


def rejected_event_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """List unparseable cards with their rejection reasons, to help detect site layout changes."""
    cards = extract_cards(Source(spark, source_dir)[EVENT_PAGE])
    return filter_invalid_cards(cards).select("page_id", "card_no", "reason")


def cards_per_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and rejected cards per page, to identify pages that need refetching."""
    pages = Source(spark, source_dir)[EVENT_PAGE]
    return _count_cards_by_page(pages, extract_cards(pages))


def pages_to_event_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load events from the pages into the event dimension via a cleaned CSV feed.

    The cleaned feed is deduplicated and re-sorted on every run, so events are identified by their
    natural key rather than by line number.
    """
    warehouse = Store.at(spark, warehouse_dir)
    extracted = extract_cards(Source(spark, source_dir)[EVENT_PAGE])
    cards = materialize(
        extracted.withColumn("reason", coalesce("reason", text_rejection_reason()))
    )
    feed_folder = warehouse.folder / "feed"
    run_concurrently(
        spark,
        lambda: write_feed(clean_feed_rows(filter_valid_cards(cards)), feed_folder),
        lambda: quarantine_invalid_cards(warehouse, cards),
    )

    events = read_feed(feed_folder).withColumns(
        {
            "name": col("event_name"),
            "listed_category": col("category"),
            "category": default_if_empty("category", DEFAULT_CATEGORY),
            "line_no": lit(None).cast(ID),
        }
    )
    natural_key = ["event_date", "name", "city", "state", "category"]
    feed_order = [desc(column) for column in (*natural_key[:-1], "listed_category")]
    return (
        append_events(warehouse, events, natural_key, feed_order).read().drop("line_no")
    )
