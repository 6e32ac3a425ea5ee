"""Sampling with replacement from a DataFrame of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimsieve.functions.draws import RandomDraws
from claimsieve.operators.sampling import with_random_row_numbers
from claimsieve.sources.workspace import materialize


@dataclass(frozen=True)
class RowSampler:
    """A lookup table indexed from 1 to `size` by `_slot`, sampled by joining on a random index."""

    slots: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> RowSampler:
        """Build a sampler. Indices are derived from the unique `key`, independent of row order."""
        indexed = materialize(with_random_row_numbers(df, [key], "_slot", seed=0))
        return cls(indexed, indexed.count())

    def followed_by(self, other: RowSampler) -> RowSampler:
        """Concatenate two samplers, offsetting the indices of `other` by this sampler's size."""
        shifted = other.slots.withColumn("_slot", col("_slot") + self.size)
        return RowSampler(self.slots.unionByName(shifted), self.size + other.size)

    def take(self, df: DataFrame, index: Column) -> DataFrame:
        """Left join each row of `df` to the lookup row at `index`."""
        return (
            df.withColumn("_slot", index)
            .join(self.slots, "_slot", "left")
            .drop("_slot")
        )

    def draw(self, df: DataFrame, draws: RandomDraws, name: str) -> DataFrame:
        """Left join each row of `df` to a uniformly sampled lookup row."""
        return self.take(df, draws.integer(name, 1, self.size))
