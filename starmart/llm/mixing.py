"""Resamples the sources of a corpus to target weights using systematic sampling.

All documents in a source have the same expected number of copies. The cumulative sum of these
values, shifted by one random offset per source, assigns each document an interval, and the document
is sampled once for each integer in that interval. Documents are ordered by size, so a source's
sampled word count differs from its target by less than the size of its longest document. Only Spark
SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    size,
    try_divide,
    when,
)

from starmart.functions.draws import KeyedRandom
from starmart.llm.rows import lookup_by_row_key, row_key, split_words
from starmart.operators.ordering import (
    preceding_sum,
    with_running_columns,
    add_row_numbers,
)
from starmart.runtime.scratch import materialize, release

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so the result does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18,12)"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, weights, volume, max_copies, seed)
    repeated_keys = explode(array_repeat("row_key", "copies")).alias("row_key")
    return lookup_by_row_key(docs, plan.select(repeated_keys))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` to sample.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `row_key` for each row.

    Sizes are word counts of the full text. A budget of `volume` times the corpus size is allocated
    to sources in proportion to their weights. Each target is capped at `max_copies` times the source
    size, and any excess is redistributed to the other sources by weight. `weights` is either a
    mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order.

    A null source is treated as a regular source and sorts last. Null texts and texts with no words
    have size 0 and are never sampled. Duplicate rows and rows with a null or duplicate ID each count
    as a separate document. Ties in size are broken by a seeded row hash, so the result is
    deterministic regardless of partitioning. Empty input produces an empty plan.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError("volume must not be negative, and max_copies at least 1")
    weight = _build_weight_column(weights)
    sizes = materialize(
        docs.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            size(split_words()).cast("long").alias("size"),
            row_key(docs),
            monotonically_increasing_id().alias("serial"),
        )
    )
    targets = _compute_source_targets(
        sizes, weight, volume, max_copies
    ).withColumnRenamed("source", "name")
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0)
    with_rates = sizes.join(targets, col("source").eqNullSafe(col("name"))).withColumns(
        {
            "expected": expected_copies.cast(_COPIES_TYPE),
            "draw": KeyedRandom(seed, "row_key").bits("order"),
        }
    )
    # `serial` only breaks ties between identical rows, so a large source can be split between them.
    cumulative = with_running_columns(
        with_rates,
        ["source_no"],
        ["size", "draw", "serial"],
        before=preceding_sum("expected"),
    )
    release(sizes)

    start = col("before") + KeyedRandom(seed, "source").fraction("offset").cast(
        _COPIES_TYPE
    )
    copies = (floor(start + col("expected")) - floor(start)).cast("int").alias("copies")
    return cumulative.select(
        "doc_id", "source", "size", "source_size", "target", copies, "row_key"
    )


def _build_weight_column(weights: Weights) -> Column:
    """Build a column that looks up a source's weight by name (`source`) or index (`source_no`)."""
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return get(lit(values), (col("source_no") % len(values)).cast("int"))
    weight_cases = (
        when(col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
    )
    return coalesce(*weight_cases, lit(0.0))


def _compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Return `source`, `source_no`, `source_size` and a `target` computed by water-filling.

    Sources reach their cap in order of `ceiling / weight`. Assuming all earlier sources are capped,
    each source gives a candidate water level: the remaining words per unit of remaining weight. The
    true level is the maximum candidate, so one running sum replaces iterative redistribution for
    any number of sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(
        totals, [asc_nulls_last("source")], "source_no", start=0
    ).withColumns({"weight": weight, "ceiling": col("source_size") * max_copies})
    cumulative = with_running_columns(
        sources.filter("weight > 0").withColumn(
            "full_at", try_divide("ceiling", "weight")
        ),
        [],
        ["full_at", "source_no"],
        words_before=preceding_sum("ceiling"),
        weight_before=preceding_sum("weight"),
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_words = lit(volume * (total_words or 0)) - col("words_before")
    remaining_weight = lit(total_weight or 0.0) - col("weight_before")
    (water_level,) = cumulative.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()
    target = least(col("ceiling").cast("double"), col("weight") * (water_level or 0.0))
    return sources.select("source", "source_no", "source_size", target.alias("target"))
