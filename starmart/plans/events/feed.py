"""Jobs that clean, write and query the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from starmart.functions.dates import parse_iso_date
from starmart.functions.text import all_non_empty
from starmart.plans.warehouse.events import REJECTED_FEED_ROW
from starmart.runtime.scratch import resolve_output_folder
from starmart.schema.raw import EVENT_FEED
from starmart.sources.feed import FEED_COLUMNS, read_feed, read_feed_lines, write_feed
from starmart.sources.raw import Source
from starmart.sources.store import Store


def clean_feed_rows(feed: DataFrame) -> DataFrame:
    """Return distinct rows with a name, city and state, newest first. Nulls count as empty."""
    complete_rows = feed.select(*FEED_COLUMNS).filter(
        all_non_empty("event_name", "city", "state")
    )
    return complete_rows.fillna("").distinct().orderBy(*map(desc, FEED_COLUMNS))


def clean_event_feed(
    spark: SparkSession, source_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Rewrite the feed as CSV without duplicates or incomplete rows, newest first.

    Returns the written records, each with its `position` in the output files.
    """
    folder = resolve_output_folder(spark, feed_dir, "feed")
    write_feed(clean_feed_rows(Source(spark, source_dir)[EVENT_FEED]), folder)
    lines = read_feed_lines(folder).fillna("")
    return lines.select(col("line_no").alias("position"), *FEED_COLUMNS)


def event_feed_csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV feed to `<output_dir>/feed` and read it back with a typed date column.

    Rows with an invalid date are quarantined instead.
    """
    output = Store.at(spark, output_dir, "feed")
    feed = Source(spark, source_dir)[EVENT_FEED]
    has_valid_date = parse_iso_date("event_date").isNotNull()

    quarantine = output.quarantine.table(REJECTED_FEED_ROW)
    quarantine.append_absent(
        feed.filter(~has_valid_date).withColumn("reason", lit("bad_date"))
    )
    write_feed(feed.filter(has_valid_date), output.folder / "feed")
    return read_feed(output.folder / "feed")


def events_at_place(
    spark: SparkSession,
    source_dir: str,
    city: str | None = None,
    state: str | None = None,
    event_date: str | None = None,
) -> DataFrame:
    """Return the feed rows that exactly match a city, state and date.

    Omitted filters default to the place and date with the most rows matching the given filters.
    """
    feed = Source(spark, source_dir)[EVENT_FEED].select("line_no", *FEED_COLUMNS)
    filters = {"event_date": event_date, "state": state, "city": city}

    def filter_feed(values: dict[str, str | None]) -> DataFrame:
        filtered = feed
        for column, value in values.items():
            filtered = (
                filtered if value is None else filtered.filter(col(column) == value)
            )
        return filtered

    if None not in filters.values():
        return filter_feed(filters)
    is_valid = all_non_empty("city", "state") & parse_iso_date("event_date").isNotNull()
    counts = filter_feed(filters).filter(is_valid).groupBy(*filters).count()
    most_frequent = counts.orderBy(desc("count"), *filters).drop("count").first()
    return filter_feed(most_frequent.asDict()) if most_frequent else feed.limit(0)
