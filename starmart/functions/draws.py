"""Deterministic, seeded random values derived from a row's key.

`rand(seed)` depends on row order and partitioning, so a retried task may produce different values.
Hashing the key gives the same value on every run and every cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

from starmart.functions import ColumnOrName


class KeyedRandom:
    """Random value generator for rows identified by `key`. Each `label` is an independent draw."""

    def __init__(self, seed: int, *key: ColumnOrName):
        self._seed = seed
        self._key = key

    def bits(self, label: str) -> Column:
        """Return a uniform 64-bit integer."""
        return xxhash64(lit(f"{self._seed}:{label}"), *self._key)

    def fraction(self, label: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return shiftrightunsigned(self.bits(label), 11) / 2.0**53

    def index(self, label: str, size: int) -> Column:
        """Return a uniform integer from 0 to `size - 1`."""
        return pmod(self.bits(label), lit(size))

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniform integer from `low` to `high`, inclusive."""
        return self.index(label, high - low + 1) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        return get(lit(list(options)), self.index(label, len(options)).cast("int"))

    def weighted_bucket(self, label: str, weights: Sequence[float]) -> Column:
        """Return a 1-based bucket number, with probability proportional to `weights`."""
        if sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(f"weights must not be negative, nor all zero: {weights}")
        *thresholds, total_weight = accumulate(weights)
        sample = self.fraction(label) * total_weight
        return sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), lit(1)
        )
