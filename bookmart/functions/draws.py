"""Deterministic pseudo-random values derived from a row's key and a seed.

`rand` returns different values when rows are repartitioned or a retried task sees them in a
different order. Hashing the key is stable in both cases.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

_STEPS = 2**53


class RandomSampler:
    """Per-row sampler keyed by `key_columns`. Samples with different salts are independent."""

    def __init__(self, seed: int, *key_columns: Column):
        self._identity = [lit(seed), *key_columns]

    def fraction(self, salt: str) -> Column:
        """Sample a uniform value in [0, 1)."""
        return self.integer(salt, 0, _STEPS - 1) / _STEPS

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample a uniform integer between `low` and `high`, inclusive."""
        return low + pmod(xxhash64(lit(salt), *self._identity), lit(high - low + 1))

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        index = self.integer(salt, 0, len(values) - 1).cast("int")
        return lit(list(values))[index]

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        thresholds = zip(weights, accumulate(weights.values()))
        return coalesce(
            *[when(sample <= threshold, value) for value, threshold in thresholds]
        )
