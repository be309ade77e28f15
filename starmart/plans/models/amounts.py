"""Predicts ticket sales and repair costs.

Both targets are roughly multiplicative in their features, so both are modeled by linear regression
of the log amount on the categorical features in `traits`. The log transform also limits the
influence of outliers.

The regression uses feature hashing, which fixes the vector size, and accounts for correlated
features. Its residuals are then attributed to individual features in a table with one row per
feature, which scales to any cardinality.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expm1,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    log2,
    transform,
)

from starmart.functions import ColumnOrName
from starmart.functions.dates import day_of_week
from starmart.functions.text import words
from starmart.operators.keys import aggregate_by_key
from starmart.plans.events.matching import trips_with_event_flag
from starmart.plans.models import TRAINING_CUTOFF
from starmart.plans.tickets import with_ticket_count
from starmart.runtime.scratch import replace_materialized, materialize
from starmart.schema.raw import MAINTENANCE, TRIP, VEHICLE
from starmart.sources.raw import Source

# Small enough to solve in a single pass. Each feature is hashed twice, so full collisions are rare.
_NUM_HASHED_FEATURES = 1024

# Pseudo-count of zero-residual examples that shrinks each feature's residual effect toward zero.
_SHRINKAGE = 0.25


def _build_feature_array(**features: ColumnOrName) -> Column:
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def _predict_amounts(df: DataFrame, key: str) -> DataFrame:
    """Fits `amount` on `traits` where `is_known`, and returns the other rows with an `estimate`."""
    df = materialize(df.withColumn("label", log1p("amount")))
    max_label = df.filter("is_known").agg(F.max("label")).first()[0]
    if not max_label:
        return df.filter("NOT is_known").withColumn("estimate", lit(0.0))

    hash_terms = concat(
        "traits", transform("traits", lambda feature: concat(feature, lit("'")))
    )
    encoder = HashingTF(
        inputCol="twice", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    encoded = encoder.transform(df.withColumn("twice", hash_terms))
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        encoded.filter("is_known")
    )
    df = replace_materialized(df, model.transform(encoded).drop("twice", "features"))

    exploded = df.withColumn("trait", explode("traits"))
    effects = exploded.filter("NOT is_known").join(
        _compute_residual_effects(exploded.filter("is_known"), key), "trait"
    )
    corrections = effects.groupBy(key).agg(F.sum("effect").alias("correction"))
    corrected = col("prediction") + coalesce("correction", lit(0.0))
    clipped = greatest(least(corrected, lit(max_label)), lit(0.0))
    predictions = df.filter("NOT is_known").join(corrections, key, "left")
    return predictions.withColumn("estimate", expm1(clipped))


def _compute_residual_effects(exploded: DataFrame, key: str) -> DataFrame:
    """Returns the residual `effect` of each `trait`, weighting residuals toward rare features."""
    with_counts = exploded.join(
        aggregate_by_key(exploded, ["trait"], count("*").alias("n")), "trait"
    )
    inverse_frequency = 1 / col("n")
    weight = inverse_frequency / F.sum(inverse_frequency).over(Window.partitionBy(key))
    residual = col("label") - col("prediction")
    contributions = with_counts.select(
        "trait", (weight * residual / (col("n") + _SHRINKAGE)).alias("part")
    )
    return aggregate_by_key(contributions, ["trait"], F.sum("part").alias("effect"))


def predict_trip_demand(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predicts ticket sales for trips from `cutoff` on, using schedule, vehicle, fare and events."""
    source = Source(spark, source_dir)
    is_training = col("starts_at") < cutoff
    trips = trips_with_event_flag(source).join(source[VEHICLE], "vehicle_id", "left")
    for stop_column in ("origin_id", "destination_id"):
        volume_bucket = floor(log2(count("*"))).alias(f"size_of_{stop_column}")
        trips = trips.join(
            aggregate_by_key(
                source[TRIP].filter(is_training), [stop_column], volume_bucket
            ),
            stop_column,
            "left",
        )

    features = _build_feature_array(
        vehicle="vehicle_type",
        event="has_event",
        weekday=day_of_week("starts_at"),
        part_of_day=floor(hour("starts_at") / 4),
        fare=floor(2 * log2("fare")),
        origin="size_of_origin_id",
        destination="size_of_destination_id",
    )
    examples = with_ticket_count(trips, source).select(
        "trip_id",
        col("n_tickets").alias("amount"),
        features.alias("traits"),
        is_training.alias("is_known"),
    )
    return _predict_amounts(examples, "trip_id").selectExpr(
        "trip_id", "amount AS actual_tickets", "estimate AS predicted_tickets"
    )


def predict_repair_cost(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predicts the typical cost of repairs from `cutoff` on, as a baseline for finding outliers."""
    source = Source(spark, source_dir)
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    valid_repairs = source[MAINTENANCE].filter(
        (col("cost") > 0) & (col("cost") < float("inf"))
    )
    vehicles = source[VEHICLE].select("vehicle_id", "vehicle_type")
    examples = valid_repairs.join(vehicles, "vehicle_id", "left").select(
        "maintenance_id",
        col("cost").alias("amount"),
        concat(
            words("description"), _build_feature_array(vehicle="vehicle_type")
        ).alias("traits"),
        (col("service_date") < cutoff).alias("is_known"),
    )
    return _predict_amounts(examples, "maintenance_id").selectExpr(
        "maintenance_id", "amount AS actual_cost", "estimate AS predicted_cost"
    )
