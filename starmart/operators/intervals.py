"""Interval overlap, look-ahead and sessionization via equi-joins and aggregates on time buckets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    when,
)

from starmart.functions.dates import seconds_between, time_bucket
from starmart.operators.keys import aggregate_by_key

# Ratio between the bucket widths of consecutive grid levels in `find_overlapping_pairs`.
_GRID_RATIO = 4


def find_overlapping_pairs(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return overlapping interval pairs per key: `key`, `id_a` < `id_b` and `shared_seconds`.

    Intervals have a unique `id`, a `start` and a later, exclusive `end`. When two overlap, one
    starts inside the other. Each interval is therefore indexed under the one or two buckets it
    spans in a grid sized for its length, and each start probes its own bucket in every grid in use.
    Cost scales with the number of actual overlaps, regardless of key skew or interval length.
    """
    level = ceil(log(float(_GRID_RATIO), seconds_between("start", "end") + 1))
    with_width = intervals.withColumn("width", F.pow(_GRID_RATIO, level).cast("bigint"))
    width = col("width")
    indexed = with_width.select(
        *key,
        "width",
        explode(sequence(time_bucket("start", width), time_bucket("end", width))).alias(
            "slot"
        ),
        struct("start", "id", "end").alias("earlier"),
    )
    # Widths are powers of the ratio, so about twenty of them cover any interval length.
    widths = with_width.select(collect_set("width")).scalar()
    starts = intervals.withColumn("widths", widths).withColumn(
        "width", explode("widths")
    )
    probes = starts.select(
        *key,
        "width",
        time_bucket("start", width).alias("slot"),
        struct("start", "id", "end").alias("later"),
    )
    overlap_end = least("earlier.end", "later.end")
    return (
        indexed.join(probes, [*key, "width", "slot"])
        .filter(
            (col("earlier") < col("later")) & (col("later.start") < col("earlier.end"))
        )
        .select(
            *key,
            least("earlier.id", "later.id").alias("id_a"),
            greatest("earlier.id", "later.id").alias("id_b"),
            seconds_between("later.start", overlap_end).alias("shared_seconds"),
        )
    )


def flag_followed_by_event(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    horizon: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`, true if an event with the same key occurs 0 to `horizon` after the row.

    Both sides have their timestamp in `at`. Buckets are as wide as the horizon, so only the last
    event in a row's bucket and the first in the next matter, and each row joins one summary row.
    """
    if horizon <= timedelta(0):
        raise ValueError(f"the horizon must be positive: {horizon}")
    bucket = time_bucket("at", horizon)
    bucketed = events.select(
        *key, "at", posexplode(array(bucket, bucket - 1)).alias("ahead", "slot")
    )
    summaries = aggregate_by_key(
        bucketed,
        [*key, "slot"],
        F.max(when(col("ahead") == 0, col("at"))).alias("last_here"),
        F.min(when(col("ahead") == 1, col("at"))).alias("first_ahead"),
    )
    is_followed = (col("last_here") >= col("at")) | (
        col("first_ahead") <= col("at") + horizon
    )
    return (
        df.withColumn("slot", bucket)
        .join(summaries, [*key, "slot"], "left")
        .select(*df.columns, coalesce(is_followed, lit(False)).alias(flag_col))
    )


def merge_sessions(spans: DataFrame, key: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans that have the same key and are at most `gap` apart into sessions.

    Spans and sessions both have `first`, `last` and a count `n`, so stored sessions can be merged
    with new ones. Spans that start in the same bucket of width `gap` always share a session and are
    pre-aggregated, so the window sees at most one row per bucket even for a hot key.
    """
    aggregates = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    )
    buckets = spans.groupBy(*key, time_bucket("first", gap).alias("slot")).agg(
        *aggregates
    )

    window = Window.partitionBy(*key).orderBy("slot")
    session_expiry = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    return (
        buckets.withColumn("after_gap", col("first") > session_expiry)
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(*key, "session")
        .agg(*aggregates)
        .drop("session")
    )
