"""Queries that check key, foreign-key, not-null and length constraints. Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from starmart.functions.text import stored_length
from starmart.operators.keys import (
    MAX_SET_WORDS,
    bitmap_position,
    probably_among,
    select_smaller_side_keys,
    split_repeated_ids,
    split_repeats,
    union_all,
)
from starmart.runtime.session import use_small_partitions
from starmart.schema.table import ID, TEXT, TableSpec

# DataFrames with columns `rule` and `n_rows`, which are empty if no constraint is violated.
Violations = Iterable[DataFrame]


class ConstraintViolation(Exception):
    """Raised when rows violate a table constraint."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is never null."""
    combined = lit(False)
    for condition in conditions:
        combined |= condition
    return coalesce(combined, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(column).isNull() for column in columns)


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    return any_of(
        stored_length(column) > limit for column, limit in max_lengths.items()
    )


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `rule`, `key_value`, `n_rows` per duplicate key, plus one row for all keys with nulls."""
    has_null = any_null(key)
    # Set every column of a partially null key to null, so that all such rows form one group.
    counts = df.groupBy(*(when(~has_null, col(c)).alias(c) for c in key)).count()
    return counts.filter(has_null | (col("count") > 1)).select(
        when(has_null, "null").otherwise("duplicate").alias("rule"),
        concat_ws("|", *key).alias("key_value"),
        col("count").alias("n_rows"),
    )


def find_duplicate_values(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return `key_value`, `n_rows`, `first_id` for each duplicate value. Nulls are ignored."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).cast(TEXT).alias("key_value"))
        .agg(count("*").alias("n_rows"), F.min(id_column).alias("first_id"))
        .filter("n_rows > 1")
    )


def find_missing_parent_ids(
    df: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    """Return `missing_id`, `n_rows` per id not in `parent_ids`. Aggregates first to avoid skew."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("missing_id"))
        .agg(count("*").alias("n_rows"))
        .join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `n_rows`, `n_null`, `n_empty` for each of `columns` in a single scan."""
    dtypes = dict(df.dtypes)

    def profile_column(column: str) -> Column:
        is_empty = col(column) == "" if dtypes[column] == TEXT else lit(False)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(column).isNull()).alias("n_null"),
            count_if(is_empty).alias("n_empty"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("profiles")).select(
        inline("profiles")
    )


def find_overlong_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `table_name`, `column_name`, `row_id`, `max_length`, `actual_length` per overlong value."""
    length_structs = (
        struct(
            lit(column).alias("column_name"),
            col(spec.id_column).alias("row_id"),
            lit(limit).alias("max_length"),
            stored_length(column).alias("actual_length"),
        )
        for column, limit in spec.max_lengths.items()
    )
    return (
        df.filter(any_too_long(spec.max_lengths))
        .select(lit(spec.name).alias("table_name"), inline(array(*length_structs)))
        .filter("actual_length > max_length")
    )


def find_constraint_violations(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]
) -> Violations:
    """Yield unique-key, not-null and foreign-key violations. `parents` maps tables to their ids."""
    yield find_unique_key_violations(spec, df, spec.primary_key)
    for column in spec.unique:
        yield find_unique_key_violations(
            spec, df.filter(f"{column} IS NOT NULL"), [column]
        )
    # Parquet's null-count statistics answer this filter without reading any data.
    rows_with_nulls = df.filter(
        " OR ".join(f"{column} IS NULL" for column in spec.required)
    )
    yield _label_violations(rows_with_nulls, spec, "null in a required column")
    if spec.parents:
        yield from _find_foreign_key_violations(spec, df, parents)


def _find_foreign_key_violations(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]
) -> Violations:
    """Check all foreign keys in a single scan by comparing id bitmaps word by word.

    The data is scanned again only if an id is missing, to count the orphaned rows.
    """
    references = df.select(
        posexplode(array(*spec.parents)).alias("column_no", "id")
    ).dropna()
    parent_ids = union_all(
        parents[parent].toDF("id").withColumn("column_no", lit(column_idx))
        for column_idx, parent in enumerate(spec.parents.values())
    )
    word, bit = bitmap_position("id")
    child_bitmap = references.select("column_no", word.alias("word"), bit.alias("used"))
    parent_bitmap = parent_ids.groupBy("column_no", word.alias("word")).agg(
        bit_or(bit).alias("known")
    )
    with use_small_partitions(df.sparkSession):
        # Prefer a broadcast: every task may touch every word, so the shuffle grows superlinearly.
        if parent_bitmap.count() <= MAX_SET_WORDS:
            parent_bitmap = broadcast(parent_bitmap)
        else:
            child_bitmap = child_bitmap.groupBy("column_no", "word").agg(
                bit_or("used").alias("used")
            )
        joined_bitmaps = child_bitmap.join(parent_bitmap, ["column_no", "word"], "left")
        if not joined_bitmaps.filter("used & ~coalesce(known, 0) != 0").count():
            return
    orphans = (
        references.groupBy("column_no", "id")
        .count()
        .join(parent_ids, ["column_no", "id"], "anti")
    )
    rules = lit([f"{spec.name}: unknown {column}" for column in spec.parents])
    yield orphans.select(get(rules, col("column_no")), "count").toDF("rule", "n_rows")


def find_unique_key_violations(
    spec: TableSpec, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one violation for each duplicate value of `key`."""
    keys = df.select(*key)
    is_id = keys.dtypes == [(key[0], ID)]
    _, candidates = (
        split_repeated_ids(keys, key[0]) if is_id else split_repeats(keys, key)
    )
    duplicates = candidates.groupBy(*key).count().filter("count > 1")
    return _label_violations(duplicates, spec, f"repeated {', '.join(key)}", "count")


def find_insert_violations(
    spec: TableSpec, new_rows: DataFrame, stored: DataFrame
) -> Violations:
    """Yield the additional violations for inserts: overlong text and keys already in `stored`."""
    yield _label_violations(
        new_rows.filter(any_too_long(spec.max_lengths)), spec, "text too long"
    )
    yield from find_key_conflicts(spec, new_rows, stored)


def find_key_conflicts(
    spec: TableSpec, new_rows: DataFrame, stored: DataFrame
) -> Violations:
    """Yield violations for new rows whose key exists. Only stored rows that may conflict are shuffled.

    On most days, nearly all rows are either new or already stored. So when a key includes the day,
    the prefilter is built from the smaller side of each day, which keeps it small and also prunes
    the new rows before the shuffle.
    """
    n_new = new_rows.count()
    for key in (list(spec.primary_key), *([column] for column in spec.unique)):
        new_keys, stored_keys = new_rows.select(key), stored.select(key)
        if spec.day_key in key:
            filter_keys = select_smaller_side_keys(new_keys, stored_keys, spec.day_key)
            n_filter_keys = filter_keys.count()
            new_keys, candidates = (
                probably_among(side, filter_keys, n_filter_keys)
                for side in (new_keys, stored_keys)
            )
        else:
            candidates = probably_among(stored_keys, new_keys, n_new)
        conflicts = new_keys.join(candidates.distinct(), key, "left_semi")
        yield _label_violations(conflicts, spec, f"already stored {', '.join(key)}")


def _label_violations(
    df: DataFrame, spec: TableSpec, rule: str, n_rows: str = "1"
) -> DataFrame:
    return df.select(lit(f"{spec.name}: {rule}"), expr(n_rows)).toDF("rule", "n_rows")


def raise_on_violations(violations: Violations) -> None:
    """Raise `ConstraintViolation` if there are any violations. Collects only one count per rule."""
    all_violations = union_all(violations)
    with use_small_partitions(all_violations.sparkSession):
        totals = all_violations.groupBy("rule").sum("n_rows").collect()
    if totals:
        raise ConstraintViolation(
            "; ".join(f"{rule} ({n} rows)" for rule, n in sorted(totals))
        )
