"""Predicts an event's category from its name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    count,
    explode,
    log,
    log1p,
    min_by,
    size,
    struct,
)

from starmart.functions.text import default_if_empty, all_non_empty, words
from starmart.operators.keys import aggregate_by_key
from starmart.plans.models import TRAINING_CUTOFF
from starmart.runtime.scratch import materialize
from starmart.schema.raw import EVENT_FEED
from starmart.sources.raw import Source

# Additive smoothing: the pseudo-count added to every word in every category.
_SMOOTHING = 0.3


def classify_event_category(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predicts the category of named feed rows that lack one or were recorded from `cutoff` on.

    The model is naive Bayes over the words of the name. It is stored as a table of counts, so the
    vocabulary and the number of categories are not capped. A name with only out-of-vocabulary
    words falls back to the most frequent category.
    """
    feed = Source(spark, source_dir)[EVENT_FEED].filter(all_non_empty("event_name"))
    events = feed.withColumn("words", array_sort(words("event_name")))
    is_training = (col("recorded_on") < cutoff) & all_non_empty("category")
    training_df = events.filter(is_training)
    scoring_df = events.filter(~is_training)

    aggregates = count("*").alias("n_examples"), F.sum(size("words")).alias("n_words")
    category_stats = materialize(training_df.groupBy("category").agg(*aggregates))
    tokens = training_df.select("category", explode("words").alias("word"))
    word_counts = materialize(tokens.groupBy("word", "category").count())

    predictions = _predict_best_category(
        scoring_df.select("words").distinct(), word_counts, category_stats
    )
    majority_class = category_stats.select(
        min_by("category", struct(-col("n_examples"), "category"))
    )
    return scoring_df.join(predictions, "words", "left").select(
        "line_no",
        default_if_empty("category", None).alias("actual_category"),
        coalesce("guess", majority_class.scalar()).alias("predicted_category"),
    )


def _predict_best_category(
    tokenized_names: DataFrame, word_counts: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Returns the top-scoring category for each `words` array as `guess`.

    Only categories whose training data contains at least one of the words are considered.
    """
    vocabulary = word_counts.select("word").distinct()
    known_tokens = tokenized_names.select("words", explode("words").alias("word")).join(
        vocabulary, "word", "semi"
    )
    known_tokens = known_tokens.withColumn(
        "n_known", count("*").over(Window.partitionBy("words"))
    )
    log_likelihoods = (
        known_tokens.join(word_counts, "word")
        .groupBy("words", "n_known", "category")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).alias("evidence"))
    )
    log_normalizer = col("n_known") * log(
        col("n_words") + _SMOOTHING * vocabulary.count()
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(log("n_examples") + col("evidence") - log_normalizer, 9)
    best_category = min_by("category", struct(-score, "category")).alias("guess")
    return aggregate_by_key(
        log_likelihoods.join(category_stats, "category"), ["words"], best_category
    )
