"""Helpers for reading text columns and preserving rows of any schema through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from starmart.functions import ColumnOrName, as_column
from starmart.operators.keys import top_n_per_key

# Words are delimited by the six ASCII whitespace characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def split_words(text: ColumnOrName = "text") -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of their data types."""
    columns = [_quoted_col(name) for name in df.columns]
    return xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key that only identical rows share, even if `doc_id` is null or duplicated."""
    return concat_ws(":", "doc_id", content_hash(docs)).alias("row_key")


def nest_rows(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` and nest the original row in a `row` struct to avoid name collisions."""
    return df.select(*columns, struct(*map(_quoted_col, df.columns)).alias("row"))


def unnest_rows(nested_df: DataFrame, **new_columns: ColumnOrName) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, replacing any columns of the same name."""
    names = nested_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {
        name: as_column(value).alias(name) for name, value in new_columns.items()
    }
    return nested_df.select(*columns.values())


def deduplicate_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep one row per key. Assumes that rows with the same key are identical."""
    return top_n_per_key(df, key_columns, key_columns[:1], 1).drop("position")


def lookup_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """For each row of `keys_df`, return the row of `docs` with the same `row_key`."""
    distinct_docs = deduplicate_by_key(nest_rows(docs, row_key(docs)), "row_key")
    return unnest_rows(distinct_docs.join(keys_df.select("row_key"), "row_key"))
