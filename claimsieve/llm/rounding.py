"""Round document sampling rates to integer copy counts while preserving each group's token total.

Every document gets the integer part of its `rate`. The rest of the group's `target` is filled by
rounding documents up in order of a random priority that favours large fractions (Pareto sampling;
Rosén, 1997). The cutoff priority is found by radix selection over aggregated sizes, so no group
is ever sorted. The next document in each size bucket is then a candidate to fill the remaining gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    min_by,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from claimsieve.operators.lookup import attach, matching
from claimsieve.sources.workspace import materialize

_PRIORITY_BITS = 48
_DIGIT_BITS = 12

# Number of log-scale size buckets per doubling, which limits a group to a few hundred buckets.
_CLASSES_PER_DOUBLING = 16


def rounding_priority(rate: Column, hash_value: Column) -> Column:
    """Derive a document's `priority` (lowest first) from a 64-bit hash; null for an integer rate."""
    uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
    fraction = rate - floor(rate)
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    return when(
        fraction > 0,
        floor(down_weight / (down_weight + up_weight) * (2**_PRIORITY_BITS - 1)),
    )


def plan_rounding(df: DataFrame, group_col: str) -> DataFrame:
    """Materialize each group's plan for `is_rounded_up` from size, rate, priority and target."""
    df = materialize(df.select(group_col, "size", "rate", "priority", "target"))
    gap = greatest(F.max("target") - F.sum(floor("rate") * col("size")), lit(0.0))
    initial_cutoff = lit(0).cast("long")
    cutoffs = materialize(
        df.groupBy(group_col).agg(gap.alias("gap"), initial_cutoff.alias("cut"))
    )
    candidates = df.filter(isnotnull("priority")).select(group_col, "size", "priority")
    for remaining_bits in range(_PRIORITY_BITS, 0, -_DIGIT_BITS):
        cutoffs = materialize(
            _refine_cutoff(
                matching(candidates, cutoffs, group_col), group_col, remaining_bits
            )
        )
        if cutoffs.filter(~col("is_exact")).isEmpty():
            break
    fillers = materialize(
        _select_gap_fillers(matching(candidates, cutoffs, group_col), group_col)
    )
    return materialize(
        attach(cutoffs, fillers, group_col).select(group_col, "cut", "fillers")
    )


def is_rounded_up() -> Column:
    """Return whether a row gets an extra copy. Requires `priority` and the group's plan columns."""
    is_selected = (col("priority") < col("cut")) | array_contains(
        "fillers", col("priority")
    )
    return coalesce(is_selected, lit(False))


def _refine_cutoff(
    candidates: DataFrame, group_col: str, remaining_bits: int
) -> DataFrame:
    """Advance each `cut` to the highest radix digit whose preceding candidates all fit in `gap`."""
    digit = shiftright("priority", remaining_bits - _DIGIT_BITS).alias("digit")
    histogram = (
        candidates.filter(
            shiftright("priority", remaining_bits) == shiftright("cut", remaining_bits)
        )
        .groupBy(group_col, "gap", digit)
        .agg(
            F.sum("size").alias("size"),
            F.min("priority").alias("cut"),
            (F.min("priority") == F.max("priority")).alias("is_exact"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("digit")
    ) - col("size")
    return (
        histogram.withColumn("gap", col("gap") - preceding_size)
        .filter(col("gap") >= 0)
        .groupBy(group_col)
        .agg(F.max(struct("cut", "gap", "is_exact")).alias("last"))
        .select(group_col, "last.*")
    )


def _select_gap_fillers(candidates: DataFrame, group_col: str) -> DataFrame:
    """Fill the gap greedily, largest first, and overshoot by one document if that reduces the error."""
    sizes_by_priority = (
        candidates.filter(
            (col("priority") >= col("cut")) & (col("size") < 2 * col("gap"))
        )
        .groupBy(group_col, "gap", "priority")
        .agg(F.sum("size").alias("size"))
    )
    size_bucket = floor(log2("size") * _CLASSES_PER_DOUBLING)
    queues = (
        sizes_by_priority.groupBy(group_col, "gap", size_bucket)
        .agg(
            min_by("size", "priority").alias("size"),
            F.min("priority").alias("priority"),
        )
        .groupBy(group_col, "gap")
        .agg(
            sort_array(collect_list(struct("size", "priority")), asc=False).alias(
                "queue"
            )
        )
    )

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        selected = array_append(acc["taken"], candidate["priority"])
        updated = struct(
            (acc["gap"] - candidate["size"]).alias("gap"), selected.alias("taken")
        )
        return when(candidate["size"] <= acc["gap"], updated).otherwise(acc)

    def overshoot_if_closer(acc: Column) -> Column:
        unselected = F.filter(
            "queue", lambda x: ~array_contains(acc["taken"], x["priority"])
        )
        smallest = array_min(arrays_zip(unselected["size"], unselected["priority"]))
        with_overshoot = array_append(acc["taken"], smallest["priority"])
        return when(smallest["size"] < 2 * acc["gap"], with_overshoot).otherwise(
            acc["taken"]
        )

    initial_state = struct("gap", array().cast("array<long>").alias("taken"))
    fillers = aggregate("queue", initial_state, add_if_fits, overshoot_if_closer)
    return queues.select(group_col, fillers.alias("fillers"))
