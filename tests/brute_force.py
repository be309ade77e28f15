"""Naive reference implementations of the distributed algorithms."""

import heapq
from collections import Counter, defaultdict
from itertools import combinations


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def close_pairs(records):
    """Return (id, id, distance) for same-group (group, id, text) records within edit distance 2."""
    pairs = (
        (a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in combinations(sorted(records), 2)
        if a[0] == b[0]
    )
    return sorted(pair for pair in pairs if pair[2] <= 2)


def find_key_conflicts(keys_by_id, used_keys):
    """Return the IDs rejected for key conflicts. `keys_by_id` maps each ID to its requested keys."""
    used_keys, rejected_ids = set(used_keys), []
    for record_id, keys in sorted(keys_by_id.items()):
        if len(set(keys)) < len(keys) or used_keys.intersection(keys):
            rejected_ids.append(record_id)
        else:
            used_keys.update(keys)
    return rejected_ids


def components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in members.items()
    )


def cheapest_paths(start, edges):
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    best, queue = {}, [(0, 0, start)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (node, cost, hops)
            for neighbour, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, neighbour))
    return sorted(best.values())


def page_rank(nodes, weights, n_steps=20):
    """Compute weighted PageRank. `weights` maps each (src, dst) edge to its weight."""
    out_weight = Counter()
    for (src, _), weight in weights.items():
        out_weight[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(n_steps):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weight[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weight[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
