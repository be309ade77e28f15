"""Column expressions for cleaning, normalizing and validating text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    get,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring,
    translate,
    trim,
    when,
)

from starmart.functions import ColumnOrName, as_column
from starmart.schema.raw import VEHICLE


def all_non_empty(*texts: ColumnOrName) -> Column:
    """Check that no value is null or empty. Whitespace counts as content. Never returns null."""
    condition = lit(True)
    for text in map(as_column, texts):
        condition &= text.isNotNull() & (text != "")
    return condition


def default_if_empty(text: ColumnOrName, default: str | None) -> Column:
    """Replace null and empty strings with `default`. Whitespace-only strings are unchanged."""
    return when(all_non_empty(text), as_column(text)).otherwise(default)


def stored_length(text: ColumnOrName) -> Column:
    """Return the length checked against column limits: code points, excluding trailing spaces."""
    return length(rtrim(text))


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike `trim`, which only strips spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def split_place(place: ColumnOrName) -> Column:
    """Parse `Palmas / TO` into a (city, state) struct, or null unless it has exactly one slash."""
    parts = split(place, "/")
    city, state = (strip_text(get(parts, index)) for index in (0, 1))
    return when(size(parts) == 2, struct(city.alias("city"), state.alias("state")))


def normalize_plate(plate: ColumnOrName) -> Column:
    """Remove hyphens and truncate to the maximum license plate length."""
    return substring(translate(plate, "-", ""), 1, VEHICLE.max_lengths["plate"])


def normalize_tax_id(tax_id: ColumnOrName) -> Column:
    """Remove dots and hyphens, preserving leading zeros."""
    return translate(tax_id, ".-", "")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase words, where a word is a run of letters."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0))


def fold(text: ColumnOrName) -> Column:
    """Normalize text for matching: strip accents, lowercase and trim spaces."""

    # Spark has no built-in for Unicode normalization.
    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFD")

    return trim(lower(regexp_replace(decompose(text), r"\p{M}", "")))
