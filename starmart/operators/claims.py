"""First-come, first-served conflict resolution across multiple unique keys.

A claimant acquires all of its keys or none, and a rejected claimant does not block others. Given
the rows (1, A), (2, A), (2, B), the first and third are accepted, so deduplicating one key at a time
would be wrong: each decision can depend on the previous one, in a chain of any length.

Joins resolve everything except conflicting keys. Those claims are range-partitioned into bounded
slices in arrival order, and each task resolves whatever does not depend on an earlier slice. This
repeats as long as each iteration halves the pending claims. What remains are long dependency
chains. These are processed from their earliest claim onward, one bounded wave at a time, with
independent chains in parallel, so the total work stays linear.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lead,
    lit,
    spark_partition_id,
)

from starmart.operators.graph import connected_components
from starmart.operators.keys import aggregate_by_key, union_all
from starmart.operators.ordering import preceding_sum, with_running_columns
from starmart.runtime.scratch import (
    TemporaryFolder,
    replace_materialized,
    materialize,
    release,
)

CLAIMS_PER_TASK = 50_000

# The state of a key for a claimant. A claimant's outcome is the maximum state among its keys.
_FREE, _IN_DOUBT, _TAKEN = range(3)


def find_rejected_claimants(
    candidates: DataFrame,
    stored: DataFrame,
    claimant_col: str,
    keys: Sequence[str],
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the claimant ids that would be rejected if inserted into `stored` in ascending order.

    Each of `keys` is a column with a unique constraint; nulls never conflict. A claimant may have
    many rows in `candidates`, and is also rejected if those rows conflict with each other.
    """
    claims = materialize(
        _explode_claims(
            candidates.withColumnRenamed(claimant_col, "claimant"), keys, "claimant"
        )
    )
    existing_keys = aggregate_by_key(_explode_claims(stored, keys), ["key"], count("*"))
    duplicate_claims = claims.groupBy("claimant", "key").count().where("count > 1")
    invalid_claims = union_all(
        [duplicate_claims, claims.join(existing_keys, "key", "left_semi")]
    )
    rejected = [materialize(invalid_claims.select("claimant").distinct())]

    pending = _find_conflicting_claims(
        claims.join(rejected[0], "claimant", "left_anti")
    )
    prev_n_claims = math.inf
    while n_claims := pending.count():
        if n_claims > max(prev_n_claims / 2, claims_per_task):
            rejected += _resolve_claims_in_waves(pending, claims_per_task)
            break
        outcomes = _resolve_claims_in_slices(
            pending, math.ceil(n_claims / claims_per_task)
        )
        rejected.append(outcomes.where(col("outcome") == _TAKEN).select("claimant"))
        if outcomes.where(col("outcome") == _IN_DOUBT).isEmpty():
            break
        with_outcomes = materialize(pending.join(outcomes, "claimant"))
        unresolved = with_outcomes.where(col("outcome") == _IN_DOUBT)
        blocked = unresolved.join(
            with_outcomes.where(col("outcome") == _FREE), "key", "left_semi"
        )
        rejected.append(materialize(blocked.select("claimant").distinct()))
        remaining = _find_conflicting_claims(
            unresolved.join(rejected[-1], "claimant", "left_anti")
        )
        release(pending, with_outcomes)
        pending, prev_n_claims = remaining, n_claims
    release(claims, pending)
    return union_all(rejected).toDF(claimant_col)


def _resolve_claims_in_waves(
    claims: DataFrame, claims_per_task: int
) -> Iterator[DataFrame]:
    """Yield the rejected claimants of each wave. Claims are not read until their wave is processed.

    A taken key is propagated only to the next wave that claims it.
    """
    spark = claims.sparkSession
    temp_dir = TemporaryFolder(spark)
    claims_dir = temp_dir / "claims"
    taken_dir = temp_dir / "taken"
    _assign_waves(claims, claims_per_task).write.partitionBy("front").parquet(
        claims_dir.uri
    )
    for partition in sorted(
        claims_dir.child_names("front="), key=lambda name: (len(name), name)
    ):
        (taken_dir / partition).make_folder()
        wave = spark.read.parquet((claims_dir / partition).uri)
        taken_keys = spark.read.schema("key string").parquet(
            (taken_dir / partition).uri
        )
        blocked = wave.join(taken_keys, "key", "semi").select("claimant").distinct()
        conflicts = _find_conflicting_claims(
            wave.join(blocked, "claimant", "anti"), "chain"
        )
        outcomes = _decide(conflicts.repartition("chain"), is_cut=lit(False))
        rejected_in_wave = outcomes.where(col("outcome") == _TAKEN).select("claimant")
        rejected = replace_materialized(conflicts, blocked.union(rejected_in_wave))
        yield rejected

        accepted = wave.join(rejected, "claimant", "anti")
        unavailable = union_all([accepted, wave.join(taken_keys, "key", "semi")])
        propagated_keys = (
            unavailable.selectExpr("key", "next_front AS front").dropna().distinct()
        )
        propagated_keys.write.partitionBy("front").mode("append").parquet(taken_dir.uri)
    temp_dir.remove()


def _assign_waves(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Add `chain` (connected component), `front` (wave) and `next_front` (the key's next wave).

    A claimant is never split across waves. One with very many keys ends its wave, and only those
    of its keys that conflict with other claimants in the wave are sent to a task.
    """
    first_claims = claims.where("is_first").selectExpr("key", "claimant AS dst")
    edges = claims.join(first_claims, "key").selectExpr("claimant AS src", "dst")
    claim_counts = claims.groupBy(col("claimant").alias("node")).count()
    nodes = claim_counts.join(connected_components(claim_counts, edges), "node")
    assignments = with_running_columns(
        nodes, ["component"], ["node"], before=preceding_sum("count")
    ).selectExpr(
        "node AS claimant",
        "component AS chain",
        f"before DIV {claims_per_task} AS front",
    )
    claims = claims.drop("is_first").join(assignments, "claimant")
    next_wave = lead("front").over(Window.partitionBy("key").orderBy("front"))
    key_waves = (
        claims.select("key", "front").distinct().withColumn("next_front", next_wave)
    )
    return claims.join(key_waves, ["key", "front"]).hint("rebalance", col("front"))


def _explode_claims(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    """Return one row per non-null value in `keys`, prefixed by column index to avoid collisions."""
    prefixed_keys = [
        concat(lit(f"{n}:"), col(key).cast("string")) for n, key in enumerate(keys)
    ]
    claims = df.select(*extra_cols, explode(array(*prefixed_keys)).alias("key"))
    return claims.where(col("key").isNotNull())


def _find_conflicting_claims(claims: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the claims on keys with multiple claimants. `is_first` flags the earliest per key."""
    key_stats = aggregate_by_key(
        claims, ["key"], F.min("claimant").alias("first"), count("*").alias("n")
    )
    return materialize(
        claims.join(key_stats.where("n > 1"), "key").select(
            "claimant",
            "key",
            (col("claimant") == col("first")).alias("is_first"),
            *extra_cols,
        )
    )


def _resolve_claims_in_slices(claims: DataFrame, n_slices: int) -> DataFrame:
    """Return one outcome per claimant. A claimant with very many keys may span several slices."""
    partitioned = claims.repartitionByRange(n_slices, "claimant", "key")
    outcomes = _decide(partitioned, is_cut=spark_partition_id() > 0)
    return materialize(
        outcomes.groupBy("claimant").agg(F.max("outcome").alias("outcome"))
    )


def _decide(claims: DataFrame, is_cut: Column) -> DataFrame:
    """Resolve claims per partition. `is_cut` means its first claimant may be incomplete."""

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Process claimants in order. Keys first claimed in an earlier slice start as `_IN_DOUBT`."""
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        key_states: dict[str, int] = {}
        outcomes = []
        for claimant, group in groupby(rows, itemgetter(0)):
            group = list(group)
            outcome = max(
                key_states.setdefault(c.key, _FREE if c.is_first else _IN_DOUBT)
                for c in group
            )
            if outcome != _TAKEN:
                may_have_more_keys = not outcomes and group[0].is_cut
                is_accepted = outcome == _FREE and not may_have_more_keys
                key_states.update(
                    (c.key, _TAKEN if is_accepted else _IN_DOUBT) for c in group
                )
            outcomes.append((claimant, outcome))
        yield pd.DataFrame(outcomes, columns=["claimant", "outcome"])

    return (
        claims.sortWithinPartitions("claimant")
        .select("claimant", "key", "is_first", is_cut.alias("is_cut"))
        .mapInPandas(resolve_partition, "claimant bigint, outcome int")
    )
