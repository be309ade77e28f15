"""The event feed as a file: CSV with the header `date,event,city,state,category`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.text import default_if_empty
from starmart.operators.ordering import add_record_numbers
from starmart.runtime.paths import SharedPath
from starmart.schema.table import DATE, TEXT
from starmart.sources.csv import read_csv, write_csv

# The feed's internal column names and the corresponding CSV header names.
FEED_COLUMNS = ("event_date", "event_name", "city", "state", "category")
FEED_HEADER = ("date", "event", "city", "state", "category")


def write_feed(events_df: DataFrame, folder: SharedPath) -> None:
    """Overwrite the feed, preserving row order. Empty strings are written as nulls."""
    fields = (default_if_empty(col(column).cast(TEXT), None) for column in FEED_COLUMNS)
    write_csv(events_df.select(*fields).toDF(*FEED_HEADER), folder)


def read_feed(folder: SharedPath) -> DataFrame:
    """Read the feed with parsed dates. Empty fields become null; a malformed date fails the job."""
    return _read_feed_csv(folder, DATE).toDF(*FEED_COLUMNS)


def read_feed_lines(folder: SharedPath) -> DataFrame:
    """Read the feed as unvalidated strings, adding the 1-based record number as `line_no`."""
    return add_record_numbers(_read_feed_csv(folder, TEXT), "line_no").toDF(
        *FEED_COLUMNS, "line_no"
    )


def _read_feed_csv(folder: SharedPath, date_type: str) -> DataFrame:
    date_field, *text_fields = FEED_HEADER
    schema = ", ".join(
        [f"{date_field} {date_type}", *(f"{name} {TEXT}" for name in text_fields)]
    )
    return read_csv(folder, schema, empty_is_null=True)
