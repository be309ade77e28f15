"""Iterative graph algorithms implemented with joins and aggregations.

Edges have the columns `src` and `dst`, and nodes the column `node`. State is materialized every
few iterations to keep query plans short and limit recomputation after an executor failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starmart.operators.keys import aggregate_by_key, union_all
from starmart.runtime.scratch import replace_materialized, materialize, release

# Hops within the same query plan reuse a single shuffle of the edges.
_HOPS_PER_PLAN = 4

# A well-connected graph converges within this many plans and does not need shortcut edges.
_PLANS_BEFORE_SHORTCUTS = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (lowest node id) and `size`, ignoring edge direction.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    neighbor that ranks first in a new random order. The graph shrinks by a constant factor per
    iteration, so even a single long chain takes a logarithmic number of iterations.
    """
    both_directions = array(
        struct("src", "dst"), expr("struct(dst AS src, src AS dst)")
    )
    edges = materialize(
        edges.filter("src != dst").select(inline(both_directions)).distinct()
    )
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, step=len(mappings))
        )
        mappings.append(representatives)
        edges = replace_materialized(edges, _contract_edges(edges, representatives))

    # Compose the mappings in reverse order, since the latest ones are the smallest.
    labels, *earlier_mappings = [
        *reversed(mappings),
        nodes.select("node", col("node").alias("leader")),
    ]
    for representatives in earlier_mappings:
        labels = representatives.join(
            labels.toDF("leader", "last"), "leader", "left"
        ).select("node", coalesce("last", "leader").alias("leader"))
    labels = materialize(labels)
    release(edges, *mappings)
    components = aggregate_by_key(
        labels, ["leader"], F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(components, "leader").select("node", "component", "size")


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its top-ranked neighbor (or itself), then apply one pointer jump."""
    neighbors = edges.select(
        col("src").alias("node"), explode(array("src", "dst")).alias("near")
    )
    top_neighbor = min_by("near", xxhash64(lit(step), "near")).alias("choice")
    parents = aggregate_by_key(neighbors, ["node"], top_neighbor)
    return parents.join(parents.toDF("choice", "leader"), "choice").select(
        "node", "leader"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("src", "src_leader"), "src")
        .join(representatives.toDF("dst", "dst_leader"), "dst")
        .select(col("src_leader").alias("src"), col("dst_leader").alias("dst"))
        .filter("src != dst")
        .distinct()
    )


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node`, `cost` and `hops` for every node reachable from `sources`.

    Edges must have a non-negative `cost`, in a type wide enough for the totals. `hops` is the
    minimum edge count among the cheapest paths. Only nodes that have just improved are expanded
    again. If convergence is slow, chains get shortcut edges that double in length with every plan.
    """
    edges = shortcuts = materialize(
        edges.select("src", "dst", "cost", lit(1).alias("hops"))
    )
    zero_cost = lit(0).cast(edges.schema["cost"].dataType)
    best = sources.withColumns(
        {"cost": zero_cost, "hops": lit(0), "improved": lit(True)}
    )
    best, n_plans = materialize(best), 0
    while not (frontier := best.filter("improved")).isEmpty():
        if n_plans >= _PLANS_BEFORE_SHORTCUTS and not shortcuts.isEmpty():
            stale_dfs = (shortcuts, edges)
            shortcuts = _build_shortcut_edges(shortcuts)
            edges = materialize(
                _keep_min_per_key(union_all([edges, shortcuts]), "src", "dst")
            )
            release(*stale_dfs)
        paths = [best.withColumn("improved", lit(False))]
        for _ in range(_HOPS_PER_PLAN):
            frontier = _keep_min_per_key(_extend_paths(frontier, "node", edges), "node")
            paths.append(frontier)
        best = replace_materialized(best, _keep_min_per_key(union_all(paths), "node"))
        n_plans = n_plans + 1
    release(edges, shortcuts)
    return best.drop("improved")


def _extend_paths(paths: DataFrame, end_col: str, edges: DataFrame) -> DataFrame:
    """Extend each path along every outgoing edge of the node in `end_col`."""
    out_edges = edges.select("src", "dst", "cost", "hops").toDF(
        end_col, "next", "more_cost", "more_hops"
    )
    updated_cols = {
        end_col: col("next"),
        "cost": (col("cost") + col("more_cost")).cast(paths.schema["cost"].dataType),
        "hops": col("hops") + col("more_hops"),
    }
    return (
        paths.join(out_edges, end_col).withColumns(updated_cols).select(paths.columns)
    )


def _keep_min_per_key(paths: DataFrame, *key: str) -> DataFrame:
    """Return the minimum row per key, comparing the non-key columns from left to right."""
    min_path = F.min(struct(*paths.drop(*key).columns)).alias("path")
    return aggregate_by_key(paths, key, min_path).select(*key, "path.*")


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build edges that bypass nodes of degree at most four, such as those in a two-way chain."""
    incident = edges.withColumn("via", explode(array("src", "dst")))
    low_degree = aggregate_by_key(incident, ["via"], count("*").alias("degree")).filter(
        "degree <= 4"
    )
    incident = materialize(incident.join(low_degree, "via", "semi"))
    in_edges = incident.filter("via = dst").drop("via")
    out_edges = incident.filter("via = src")
    return replace_materialized(
        incident, _extend_paths(in_edges, "dst", out_edges).filter("src != dst")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, n_steps: int
) -> DataFrame:
    """Return `node` and `score` after `n_steps` iterations of PageRank. The scores sum to 1.

    Edges must have a positive `weight` and connect known nodes. Mass that does not follow an edge,
    including the whole score of a dangling node, teleports uniformly to all nodes. The result is
    therefore a weighted sum of uniform distributions propagated for 0, 1, 2, ... steps. Only one
    such distribution is propagated; each step's teleport mass is derived from its per-step totals.
    """
    edges = materialize(edges.select(col("src").alias("node"), "dst", "weight"))
    out_weights = aggregate_by_key(edges, ["node"], F.sum("weight").alias("outgoing"))
    probability = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = replace_materialized(
        edges, edges.join(out_weights, "node").select("node", "dst", probability)
    )

    mass = nodes.select("node", lit(1 / max(nodes.count(), 1)).alias("part"))
    batches = [mass.withColumn("step", lit(0))]
    for batch_start in range(1, n_steps + 1, _HOPS_PER_PLAN):
        steps = range(batch_start, min(batch_start + _HOPS_PER_PLAN, n_steps + 1))
        states = []
        for step in steps:
            contributions = transitions.join(mass, "node").groupBy("dst")
            mass = contributions.agg(F.sum(col("part") * col("share"))).toDF(
                "node", "part"
            )
            states.append(mass.withColumn("step", lit(step)))
        batches.append(materialize(union_all(states)))
        mass = batches[-1].filter(col("step") == steps[-1]).drop("step")

    all_states = union_all(batches)
    mass_by_step = dict(all_states.groupBy("step").sum("part").collect())
    teleport_mass = [1.0]
    for _ in range(n_steps):
        edge_mass = sum(
            amount * mass_by_step.get(age, 0)
            for age, amount in enumerate(teleport_mass, 1)
        )
        teleport_mass.insert(0, 1 - edge_mass)
    score = F.sum(col("part") * get(lit(teleport_mass), col("step"))).alias("score")
    scores = materialize(all_states.groupBy("node").agg(score))
    release(transitions, *batches)
    return scores
