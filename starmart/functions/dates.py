"""Column expressions for dates and wall-clock times.

Timestamps are timezone-naive. This module avoids `date_format`, `date_trunc` and `unix_timestamp`
because they convert through the session time zone, which shifts times in a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    dayofweek,
    floor,
    get,
    hour,
    lit,
    lower,
    make_dt_interval,
    overlay,
    regexp_extract,
    rtrim,
    substring_index,
    trunc,
    when,
)

from starmart.functions import ColumnOrName, as_column
from starmart.schema.table import DATE, TIMESTAMP

# Portuguese weekday names (Sunday first) and month abbreviations (January first).
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

# Two-digit years at or above the pivot map to 19xx and lower ones to 20xx, as in POSIX.
TWO_DIGIT_YEAR_PIVOT = 69

NOON = "12:00:00.000000"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PORTUGUESE_DATE_PATTERN = r"(?U)\A([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{2})\z"


def cast_to_date(moment: ColumnOrName) -> Column:
    return as_column(moment).cast(DATE)


def truncate_to_month(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(cast_to_date(moment), "month")


def is_in_months(moment: str, months: Iterable[str]) -> Column:
    """Check whether a timestamp is in `months`, using ranges for Parquet predicate pushdown."""
    starts = {date.fromisoformat(month) for month in months}
    ends = {(start + timedelta(days=31)).replace(day=1) for start in starts}
    predicate = lit(False)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        low, high = (lit(day).cast(TIMESTAMP) for day in (start, end))
        predicate |= (col(moment) >= low) & (col(moment) < high)
    return predicate


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return cast_to_date(moment).cast(TIMESTAMP) + make_dt_interval(hours=hour(moment))


def day_of_week(moment: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(cast_to_date(moment)) - 1


def weekday_name(moment: ColumnOrName) -> Column:
    return get(lit(list(WEEKDAY_NAMES)), day_of_week(moment))


def time_of_day(moment: ColumnOrName) -> Column:
    """Format the time part of a timestamp as `HH:mm:ss.SSSSSS`."""
    time_part = substring_index(as_column(moment).cast("string"), " ", -1)
    return overlay(lit("00:00:00.000000"), time_part, 1)


def short_time_of_day(time: ColumnOrName) -> Column:
    """Strip trailing fractional zeros from a `time_of_day`, e.g. `10:00:00` or `10:00:00.5`."""
    return rtrim(rtrim(time, lit("0")), lit("."))


def expand_time_of_day(time: ColumnOrName) -> Column:
    """Pad a `short_time_of_day` back to `HH:mm:ss.SSSSSS`. Return null for invalid times."""
    is_valid = as_column(time).rlike(
        r"\A([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?\z"
    )
    return when(is_valid, overlay(lit("00:00:00.000000"), time, 1))


def combine_date_and_time(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and a `time_of_day` into a timestamp."""
    return concat_ws(" ", day, time).cast(TIMESTAMP)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket(moment: ColumnOrName, width: timedelta | Column) -> Column:
    """Return the index of a timestamp's fixed-width bucket. A Column `width` is in seconds."""
    seconds = (as_column(moment) - lit("0001-01-01").cast(TIMESTAMP)).cast("bigint")
    return floor(
        seconds / (width.total_seconds() if isinstance(width, timedelta) else width)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(DATE))


def parse_portuguese_date(text: ColumnOrName) -> Column:
    """Parse a Portuguese date such as `5 fev 25`, case-insensitively. Return null if invalid."""
    day, month_name, year = (
        regexp_extract(text, _PORTUGUESE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(list(MONTH_NAMES)), lower(month_name))
    century = when(year.try_cast("int") >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    return concat_ws("-", concat(century, year), month, day).try_cast(DATE)
