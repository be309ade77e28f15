"""Passenger retention prediction and destination recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from starmart.functions.dates import cast_to_date
from starmart.operators.keys import aggregate_by_key, top_n_per_key, union_all
from starmart.operators.ordering import (
    preceding_sum,
    with_running_columns,
    add_row_numbers,
)
from starmart.plans.models import TRAINING_CUTOFF
from starmart.plans.tickets import get_purchases, get_purchases_with_trips
from starmart.runtime.scratch import materialize, materialized
from starmart.runtime.session import repartition_evenly
from starmart.sources.raw import Source

_ACTIVITY_FEATURES = ("frequency", "recent_frequency", "absence", "tenure")
_RECENT_DAYS = 90

# Synthetic prior: two in three regular buyers return, as does one in three lapsed one-time buyers.
_REGULAR = (2.5, 1.5, 3.0, 5.5)
_LAPSED = (0.7, 0.0, 14.0, 5.3)
_PRIOR_SAMPLES = [
    {**dict(zip(_ACTIVITY_FEATURES, feature_values)), "bought_again": i < n_returning}
    for feature_values, n_returning in ((_REGULAR, 2), (_LAPSED, 1))
    for i in range(3)
]

_RANKS_PER_CHUNK = 1024


def _build_activity_features(
    daily_purchases: DataFrame, as_of_date: Column, horizon_months: int
) -> DataFrame:
    """Computes each passenger's features at `as_of_date`, and whether they bought in the horizon."""
    days_ago = datediff(as_of_date, "day")
    is_past = days_ago > 0
    is_in_horizon = ~is_past & (col("day") < add_months(as_of_date, horizon_months))
    return (
        daily_purchases.groupBy("passenger_id")
        .agg(
            F.sum(when(is_past, col("count"))).alias("past_tickets"),
            bool_or(is_in_horizon).alias("bought_again"),
            log1p(count_if(is_past)).alias("frequency"),
            log1p(count_if(is_past & (days_ago <= _RECENT_DAYS))).alias(
                "recent_frequency"
            ),
            sqrt(F.min(when(is_past, days_ago))).alias("absence"),
            log(F.max(when(is_past, days_ago))).alias("tenure"),
        )
        .filter("past_tickets > 0")
    )


def predict_passenger_return(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon_months: int = 6,
) -> DataFrame:
    """Estimates each passenger's probability of buying again within the horizon after `cutoff`.

    The model is trained on a snapshot from one horizon earlier, so purchases from `cutoff` on do
    not leak into training. Six synthetic samples act as a weak prior, which keeps the model defined
    for any history, even an empty one, and is quickly outweighed by real data.
    """
    tickets = get_purchases(Source(spark, source_dir)).withColumn(
        "day", cast_to_date("paid_at")
    )
    daily_purchases = materialize(tickets.groupBy("passenger_id", "day").count())
    snapshot_date = add_months(lit(cutoff), -horizon_months)
    snapshot = _build_activity_features(daily_purchases, snapshot_date, horizon_months)
    prior_samples = array(
        *(
            struct(*(lit(v).alias(k) for k, v in sample.items()))
            for sample in _PRIOR_SAMPLES
        )
    )
    examples = union_all([snapshot, spark.range(1).select(inline(prior_samples))])
    assembler = VectorAssembler(
        inputCols=list(_ACTIVITY_FEATURES), outputCol="features"
    )
    regression = LogisticRegression(regParam=0.001, tol=1e-4)
    with materialized(
        examples.withColumn("label", expr("double(bought_again)"))
    ) as training_df:
        model = Pipeline(stages=[assembler, regression]).fit(training_df)

    predictions = model.transform(
        _build_activity_features(daily_purchases, lit(cutoff), horizon_months)
    )
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        "passenger_id", "past_tickets", "bought_again", probability.alias("probability")
    )


def recommend_destinations(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF, k: int = 5
) -> DataFrame:
    """Recommends the top `k` unvisited destinations for each passenger, in rank order.

    A passenger's anchor destination (the `haunt` column) is the one with the highest TF-IDF: they
    visit it often and few others do. Candidates are ranked by popularity among passengers with the
    same anchor, then by overall popularity. This avoids pairwise comparison of passengers.
    """
    history = get_purchases_with_trips(Source(spark, source_dir)).filter(
        col("paid_at") < cutoff
    )
    visits = materialize(history.groupBy("passenger_id", "destination_id").count())
    popularity = visits.groupBy("destination_id").agg(count("*").alias("visitors"))
    global_ranking = add_row_numbers(
        popularity, [desc("visitors"), "destination_id"], "place"
    )
    passengers = materialize(_get_anchor_destinations(visits, global_ranking))
    anchor_ranking = _rank_destinations_by_anchor(visits, passengers, global_ranking)

    # A ranking's top k unvisited destinations are always among its first n_visited + k, and the
    # global ranking is needed only as a fallback when the anchor's ranking is shorter than that.
    max_rank = col("n_visited") + k
    fallback_passengers = passengers.withColumn("place", max_rank).join(
        anchor_ranking, ["haunt", "place"], "anti"
    )
    peer_candidates = _explode_range(passengers, max_rank, "place").join(
        anchor_ranking, ["haunt", "place"]
    )
    global_candidates = _explode_range(fallback_passengers, max_rank, "place").join(
        global_ranking, "place"
    )
    candidates = (
        union_all(
            [
                peer_candidates.withColumnRenamed("place", "among_peers"),
                global_candidates,
            ]
        )
        .groupBy("passenger_id", "destination_id")
        .agg(F.min("among_peers").alias("among_peers"), F.min("place").alias("overall"))
        .join(visits, ["passenger_id", "destination_id"], "left_anti")
    )
    top_k = top_n_per_key(
        candidates, ["passenger_id"], [asc_nulls_last("among_peers"), "overall"], k
    )
    return top_k.select("passenger_id", "position", "destination_id")


def _get_anchor_destinations(visits: DataFrame, popularity: DataFrame) -> DataFrame:
    """Returns each passenger's highest TF-IDF destination as `haunt`, along with `n_visited`."""
    n_passengers = visits.select(count_distinct("passenger_id")).scalar()
    tf_idf = col("count") * log(n_passengers / col("visitors"))
    anchor = min_by(
        "destination_id", struct(-tf_idf, -col("visitors"), "destination_id")
    )
    return (
        visits.join(popularity, "destination_id")
        .groupBy("passenger_id")
        .agg(anchor.alias("haunt"), count("*").alias("n_visited"))
    )


def _rank_destinations_by_anchor(
    visits: DataFrame, anchors: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Ranks destinations by popularity among passengers sharing an anchor; `place` is 1-based."""
    peer_visits = visits.join(anchors, "passenger_id")
    peer_counts = aggregate_by_key(
        peer_visits, ["haunt", "destination_id"], count("*").alias("peers")
    )
    return with_running_columns(
        peer_counts.join(
            popularity.select("destination_id", "visitors"), "destination_id"
        ),
        group=["haunt"],
        order=[desc("peers"), desc("visitors"), "destination_id"],
        n_better=preceding_sum(lit(1)),
    ).select("haunt", "destination_id", (col("n_better") + 1).alias("place"))


def _explode_range(df: DataFrame, limit: Column, output_column: str) -> DataFrame:
    """Repeats each row with `output_column` from 1 to `limit`, in chunks spread across tasks."""
    chunk_starts = sequence(lit(1), limit, lit(_RANKS_PER_CHUNK))
    chunks = repartition_evenly(df.withColumn("first", explode(chunk_starts)))
    chunk_values = sequence("first", least(col("first") + _RANKS_PER_CHUNK - 1, limit))
    return chunks.withColumn(output_column, explode(chunk_values)).drop("first")
