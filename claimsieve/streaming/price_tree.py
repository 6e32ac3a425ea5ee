"""Maintain exact price quantiles per category without rescanning the prices.

A hierarchical histogram counts claims per price and per bucket at three nested levels, so each
change updates four counts. A rank is located top-down: the counts at one level identify the bucket
that contains it, and only that bucket's children are read. All levels share one table, clustered by
level, category and price, so a bucket's children form one contiguous range.
"""

import functools
import operator
import sys
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimsieve.functions.measures import clamp, is_finite, log_bucket
from claimsieve.operators.clustering import NUM_HASH_BUCKETS, hash_bucket
from claimsieve.operators.lookup import matching
from claimsieve.sources.upserts import SumTable
from claimsieve.sources.workspace import materialize

_CATEGORY = "diagnosis_category"
_AMOUNT = "claim_amount"
_SCHEMA = f"level int, {_CATEGORY} string, start long, {_AMOUNT} double, claims long"

# Each price maps to a fine-grained log-scale bucket index. This many bits cover all doubles.
_BUCKET_BITS = 47
_BUCKETS_PER_UNIT = 2**35

# Number of low index bits spanned by a bucket at each level. The leaf level holds the exact prices.
# Top-level buckets are 3% wide, and each of the next two levels is 4,096 times finer.
_SPAN_BITS = (30, 18, 6, 0)
_LEAF_LEVEL = len(_SPAN_BITS) - 1

# Skip straight to the leaf level when no selected bucket has more claims than child buckets.
_FEW_CLAIMS = 4096


class PriceTree:
    """A hierarchical price histogram stored in a folder. Reads see only versions below `before`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key_columns = ["level", _CATEGORY, "start", _AMOUNT]
        cluster_key = _slot(col("level"), col("start"))
        self._counts = SumTable(
            spark, folder, _SCHEMA, key_columns, "claims", slot=cluster_key
        )

    def add(self, count_deltas: DataFrame, version: int) -> None:
        """Add signed `claims` counts, ignoring null categories and null or non-finite amounts."""
        if version > self._counts.next_version():
            raise ValueError(f"the price counts before version {version} are missing")
        valid_deltas = count_deltas.filter(isnotnull(_CATEGORY) & is_finite(_AMOUNT))
        prices = valid_deltas.groupBy(_CATEGORY, _AMOUNT).agg(
            F.sum("claims").alias("claims")
        )
        buckets = [
            struct(
                lit(level).alias("level"),
                col("place").bitwiseAND(-(2**bits)).alias("start"),
                when(lit(level == _LEAF_LEVEL), col(_AMOUNT)).alias(_AMOUNT),
            )
            for level, bits in enumerate(_SPAN_BITS)
        ]
        indexed = prices.filter(col("claims") != 0).withColumn(
            "place", _bucket_index(col(_AMOUNT))
        )
        self._counts.add(
            indexed.select(_CATEGORY, "claims", inline(array(*buckets))), version
        )

    def quantiles(
        self, categories: DataFrame, probabilities: Mapping[str, float], before: int
    ) -> DataFrame:
        """Return the same result as `exact_quantiles` for a materialized table of categories.

        Categories without prices are omitted.
        """
        root_columns = {
            "start": lit(0),
            "below": lit(0),
            "total": lit(None).cast("long"),
        }
        buckets = categories.withColumns(root_columns)
        bits = _BUCKET_BITS
        level = 0
        while True:
            children = self._within(buckets, bits, level, before)
            buckets = materialize(
                _select_quantile_buckets(children, probabilities.values())
            )
            bits = _SPAN_BITS[level]
            if level == _LEAF_LEVEL:
                break
            level = (
                _LEAF_LEVEL
                if buckets.filter(col("claims") > _FEW_CLAIMS).isEmpty()
                else level + 1
            )
        aggregates = [
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
        by_category = buckets.groupBy(_CATEGORY, "total").agg(*aggregates)
        return by_category.withColumnRenamed("total", "value_count")

    def prices_around(self, ranges: DataFrame, before: int) -> DataFrame:
        """Return a superset of the prices between each row's `low` and `high` in its category."""
        max_double = sys.float_info.max
        index_bounds = {
            bound: _bucket_index(clamp(bound, -max_double, max_double))
            for bound in ("low", "high")
        }
        return self._read(ranges, _LEAF_LEVEL, before, **index_bounds).select(
            _CATEGORY, _AMOUNT
        )

    def _within(
        self, buckets: DataFrame, bits: int, level: int, before: int
    ) -> DataFrame:
        """Read a level's counts within `buckets`, with each parent's `below` and `total`.

        The `outer` column holds the parent bucket's start index.
        """
        start = col("start")
        counts = self._read(
            buckets, level, before, low=start, high=start + (2**bits - 1)
        )
        parents = buckets.select(_CATEGORY, start.alias("outer"), "below", "total")
        counts = counts.withColumn("outer", start.bitwiseAND(-(2**bits)))
        return matching(counts, parents, _CATEGORY, "outer")

    def _read(
        self, ranges: DataFrame, level: int, before: int, **index_bounds: Column
    ) -> DataFrame:
        key_bounds = [
            _slot(lit(level), index).alias(bound)
            for bound, index in index_bounds.items()
        ]
        return self._counts.rows_in(ranges.select(*key_bounds), before).filter(
            col("level") == level
        )


def _bucket_index(amount: Column) -> Column:
    return log_bucket(amount, _BUCKETS_PER_UNIT) + 2 ** (_BUCKET_BITS - 1)


def _slot(level: Column, bucket_index: Column) -> Column:
    return (
        level * NUM_HASH_BUCKETS + hash_bucket(_CATEGORY)
    ) * 2**_BUCKET_BITS + bucket_index


def _select_quantile_buckets(
    counts: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Select buckets containing a rank adjacent to a quantile, with the claim count `below` each."""
    parent_window = Window.partitionBy(_CATEGORY, "outer")
    running_count = F.sum("claims").over(parent_window.orderBy("start", _AMOUNT))
    # The root bucket covers all prices, so the category total is computed at the first level.
    total = coalesce("total", F.sum("claims").over(parent_window))
    below, claims = col("below"), col("claims")
    positions = [(col("total") - 1) * probability for probability in probabilities]
    contains_rank = [
        (below - 1 < position) & (position < below + claims) for position in positions
    ]
    ranked = counts.withColumns(
        {"below": below + running_count - claims, "total": total}
    ).drop("outer")
    return ranked.filter(functools.reduce(operator.or_, contains_rank))


def _interpolate_quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates between the prices at the two nearest ranks."""
    position = (col("total") - 1) * probability
    lower, upper = floor(position), ceil(position)
    low, high = (
        F.max(when(col("below") <= rank, col(_AMOUNT))) for rank in (lower, upper)
    )
    return when(low == high, low).otherwise(
        (upper - position) * low + (position - lower) * high
    )
