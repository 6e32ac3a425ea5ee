"""Deterministic random draws derived from a seed, a name and the row key.

`rand(seed)` depends on partitioning and row order, so a retried task can produce different
values. Hashing the key instead makes the results reproducible across runs and clusters.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_add,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from claimsieve.functions.measures import ColumnOrName

Number = Column | float


class RandomDraws:
    """Random columns for rows identified by `keys`. Draws with different names are independent."""

    def __init__(self, seed: int, *keys: ColumnOrName) -> None:
        self._seed = seed
        self._keys = keys

    def bits(self, name: str) -> Column:
        """Return 64 random bits as a signed integer."""
        return xxhash64(lit(f"{self._seed}/{name}"), *self._keys)

    def uniform(self, name: str, low: Number = 0.0, high: Number = 1.0) -> Column:
        """Sample uniformly between `low` and `high`."""
        return low + (high - low) * self._unit(name)

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return low + floor((high - low + 1) * self._unit(name))

    def day(self, name: str, start: date, end: date) -> Column:
        """Sample a date uniformly from `start` to `end`, inclusive."""
        return date_add(
            lit(start), self.integer(name, 0, (end - start).days).cast("int")
        )

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self._unit(name) < probability

    def exponential(self, name: str, mean: float) -> Column:
        """Sample from an exponential distribution with the given mean."""
        return -mean * log(self._unit(name))

    def normal(self, name: str, mean: Number, stddev: Number) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self.exponential(f"{name}/radius", 2.0))
        angle = self.uniform(f"{name}/angle", 0.0, 2 * math.pi)
        return mean + stddev * radius * cos(angle)

    def resample_weight(self, name: str) -> Column:
        """Sample a Poisson(1) weight: how many times the row appears in a bootstrap resample."""
        uniform_draw = self._unit(name)
        cdf = math.exp(-1)
        weight = when(uniform_draw < cdf, 0)
        # Cap at 17: the probability of a larger weight is below the uniform draw's resolution.
        for count in range(1, 17):
            cdf += math.exp(-1) / math.factorial(count)
            weight = weight.when(uniform_draw < cdf, count)
        return weight.otherwise(17)

    def _unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self.bits(name), 12) + 0.5) / float(2**52)
