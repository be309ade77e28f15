"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration, or packing pattern, is a multiset of lengths that fits in one sequence. The LP
(Gilmore and Gomory, 1961) chooses how often to use each pattern so that all pieces are packed into
the fewest sequences. Its size depends only on the capacity, not on the number of pieces.

The LP is solved with multiplicative weights. Each length has a weight, whose logarithm is its dual
price, and a knapsack recurrence over the capacity prices all patterns at once. Selecting only the
highest-priced pattern per step would update just a few weights at a time, so the recurrence uses a
softmax: each pattern is used in proportion to the exponential of its price. Every weight is then
multiplied by a power of its length's demand-to-supply ratio, until the two converge.

The fractional solution is rounded by sampling patterns while enough pieces remain, re-solving for
the remainder, and packing the last few pieces with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

# The (length, piece count) pairs that make up one sequence.
PackingPattern = tuple[tuple[int, int], ...]
PackingPlan = Counter[PackingPattern]

# Inverse temperature of the softmax. Doubles only support exponents up to about 700.
_SHARPNESS = 500.0

# The solver has converged once supply and demand differ by less than this fraction of the tokens.
_TOLERANCE = 0.005
_MAX_STEPS = 200

# Fraction of each update that is carried over to the next one.
_MOMENTUM = 0.9

# Maximum patterns sampled per rounding pass. Each sample represents the same number of sequences.
_MAX_DRAWS = 8192
_MAX_PASSES = 12


def plan_sequences(histogram: np.ndarray, seed: int = 0) -> PackingPlan:
    """Return the number of sequences per pattern, such that every piece is packed exactly once.

    `histogram[n]` is the number of pieces with `n` tokens, from 0 (ignored) up to the capacity.
    Each rounding pass is completed with best-fit decreasing to give a candidate plan. The plan with
    the fewest sequences is returned, with ties going to the latest pass.
    """
    rng = np.random.default_rng(seed)
    remaining = np.array([0, *histogram[1:]], np.int64)
    weights = remaining / max(remaining.sum(), 1)
    partial_plan: PackingPlan = Counter()
    candidate_plans: list[PackingPlan] = []
    while remaining.any() and len(candidate_plans) < _MAX_PASSES:
        solution = solve_relaxation(remaining, weights)
        weights = solution.weights
        sampled = _round_relaxation(solution, remaining, rng)
        partial_plan += sampled
        candidate_plans.append(best_fit_decreasing(remaining, partial_plan))
        if not sampled:
            break
    return min(reversed(candidate_plans), key=Counter.total, default=partial_plan)


@dataclass(frozen=True)
class FractionalPacking:
    """A fractional packing in which a pattern's usage is the product of its pieces' weights.

    The dynamic programming tables are indexed by free space. Each holds the total weight of all
    ways to leave that space unused (`empty`), to complete it with any pieces (`finish`), or to
    complete it with pieces both before and after a given piece (`around`).
    """

    weights: np.ndarray
    empty: np.ndarray
    finish: np.ndarray
    around: np.ndarray

    @classmethod
    def price(cls, weights: np.ndarray) -> FractionalPacking:
        """Run the knapsack recurrence. Prices are relative to a length's share of the capacity."""
        size = len(weights)
        exact_fill = np.ones(size)
        reversed_weights = weights[:0:-1].copy()
        for space in range(1, size):
            exact_fill[space] = exact_fill[:space] @ reversed_weights[-space:]
        # The divisor only breaks near ties, in favor of sequences that are exactly full.
        spaces = np.arange(size)
        empty = np.exp(-_SHARPNESS * spaces / (size - 1)) / (1.0 + spaces) ** 8
        finish = np.convolve(exact_fill, empty)[:size]
        return cls(weights, empty, finish, np.convolve(exact_fill, finish)[:size])

    @property
    def sequences_per_piece(self) -> float:
        return self.finish[-1]

    @property
    def supply(self) -> np.ndarray:
        """The number of slots for each length, as a fraction of the total piece count."""
        return self.weights * self.around[::-1]

    def dual_value(self, demand: np.ndarray) -> float:
        """Return the dual objective that the solver maximizes."""
        return (
            demand[demand > 0] @ np.log(self.weights[demand > 0])
            - self.sequences_per_piece
        )

    def draw(self, n_draws: int, rng: np.random.Generator) -> PackingPlan:
        """Sample patterns in proportion to their usage by backtracking through the tables."""
        samples: list[list[int]] = [[] for _ in range(n_draws)]
        by_space = [[] for _ in self.weights[1:]] + [samples]
        for table, stop_weights in (
            (self.around, self.finish),
            (self.finish, self.empty),
        ):
            for space in range(len(by_space) - 1, 0, -1):
                pending, by_space[space] = by_space[space], []
                if pending:
                    cdf = stop_weights[space] + np.cumsum(
                        self.weights[: space + 1] * table[space::-1]
                    )
                    next_lengths = np.searchsorted(
                        cdf, (1 - rng.random(len(pending))) * cdf[-1]
                    )
                    for lengths, length in zip(pending, next_lengths.tolist()):
                        lengths.append(length)
                        by_space[space - length].append(lengths)
        length_counts = (Counter(filter(None, lengths)).items() for lengths in samples)
        return Counter(
            tuple(sorted(pairs, reverse=True)) for pairs in length_counts if pairs
        )


def solve_relaxation(counts: np.ndarray, weights: np.ndarray) -> FractionalPacking:
    """Apply multiplicative updates to `weights` until supply matches the demand in `counts`."""
    demand = counts / counts.sum()
    lengths = np.arange(len(counts))
    # All weights in a pattern are updated at once, so scale each step by that piece's share.
    rates = 1 / (1 + lengths[::-1] / (demand @ lengths))
    solution = FractionalPacking.price(np.where(counts > 0, weights, 0))
    step_size = 1.0
    velocity = 0.0
    with np.errstate(all="ignore"):
        for _ in range(_MAX_STEPS):
            if np.abs(solution.supply - demand) @ lengths < _TOLERANCE * (
                demand @ lengths
            ):
                break
            step = (
                np.where(
                    counts > 0, step_size * rates * np.log(demand / solution.supply), 0
                )
                + velocity
            )
            candidate = FractionalPacking.price(solution.weights * np.exp(step))
            if candidate.dual_value(demand) > solution.dual_value(demand):
                solution, step_size, velocity = (
                    candidate,
                    min(1.5 * step_size, 1.0),
                    _MOMENTUM * step,
                )
            elif np.any(velocity):
                velocity = 0.0
            else:
                step_size /= 4
    return solution


def _round_relaxation(
    solution: FractionalPacking, remaining: np.ndarray, rng: np.random.Generator
) -> PackingPlan:
    """Round about half of `solution` to an integer plan, decrementing `remaining` in place.

    Patterns with long pieces are allocated first because those pieces are the hardest to pack.
    """
    n_sequences = int(min(solution.sequences_per_piece, 1) * remaining.sum() / 2)
    n_draws = min(n_sequences, _MAX_DRAWS)
    plan: PackingPlan = Counter()
    for pattern, frequency in sorted(solution.draw(n_draws, rng).items(), reverse=True):
        max_sequences = min(
            int(remaining[length]) // count for length, count in pattern
        )
        plan[pattern] = min(frequency * (n_sequences // n_draws), max_sequences)
        for length, count in pattern:
            remaining[length] -= count * plan[pattern]
    return +plan


def best_fit_decreasing(counts: np.ndarray, partial_plan: PackingPlan) -> PackingPlan:
    """Extend `partial_plan` with the pieces in `counts`, longest first, using the tightest fit."""
    capacity = len(counts) - 1
    # Identical sequences are grouped as (free space, pattern, sequence count).
    groups = [
        (capacity - sum(a * b for a, b in pattern), pattern, n)
        for pattern, n in partial_plan.items()
    ]
    groups = sorted([*groups, (capacity, (), int(counts.sum()))])
    for length in range(capacity, 0, -1):
        n_remaining = int(counts[length])
        while n_remaining:
            space, pattern, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            insort(
                groups,
                (
                    space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (space, pattern, n_sequences - n_filled))
            n_remaining -= per_sequence * n_filled

    plan: PackingPlan = Counter()
    for _, pattern, n_sequences in groups:
        plan[pattern] += n_sequences
    del plan[()]
    return plan
