"""Find feed rows that need manual review: misspelled places and near-duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, min_by, struct

from starmart.functions.text import fold, all_non_empty
from starmart.operators.keys import aggregate_by_key
from starmart.operators.similarity import find_similar_pairs
from starmart.runtime.scratch import materialize
from starmart.runtime.session import use_small_partitions
from starmart.schema.raw import ADDRESS, EVENT_FEED
from starmart.sources.raw import Source


def unmatched_event_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find feed places that match no address and suggest the spelling used in the address table.

    Events at an unmatched place are never linked to revenue. A suggestion differs only in case,
    accents or surrounding spaces. If several qualify, the one with the most addresses is used.
    """
    source = Source(spark, source_dir)
    place_key = ["city", "state"]
    normalized_cols = {"folded_city": fold("city"), "folded_state": fold("state")}

    address_places = source[ADDRESS].groupBy(*place_key).count()
    most_common = min_by(struct(*place_key), struct(-col("count"), *place_key)).alias(
        "suggested"
    )
    suggestions = aggregate_by_key(
        address_places.withColumns(normalized_cols), list(normalized_cols), most_common
    )

    feed_places = (
        source[EVENT_FEED].filter(all_non_empty(*place_key)).groupBy(*place_key).count()
    )
    return (
        feed_places.join(address_places, place_key, "left_anti")
        .withColumns(normalized_cols)
        .join(suggestions, list(normalized_cols), "left")
        .select(
            *place_key,
            col("count").alias("n_rows"),
            col("suggested.city").alias("suggested_city"),
            col("suggested.state").alias("suggested_state"),
        )
    )


def near_duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find listing pairs with the same place and date whose lowercased names are within two edits.

    Exact duplicates count as one listing, identified by its first line number.
    """
    blocking_key = ["event_date", "city", "state"]
    listings = (
        Source(spark, source_dir)[EVENT_FEED]
        .filter(all_non_empty(*blocking_key, "event_name"))
        .groupBy(*blocking_key, "event_name")
        .agg(F.min("line_no").alias("id"))
        .withColumn("text", lower("event_name"))
    )
    with use_small_partitions(spark):
        return materialize(
            find_similar_pairs(listings, blocking_key).toDF(
                "line_a", "line_b", "distance"
            )
        )
