"""Data clustering that lets key lookups skip most files.

Rows are sorted by an integer bucket, stored in `BUCKET_COLUMN`. A lookup becomes a filter on bucket
ranges, so Parquet can skip files, row groups and pages using their statistics. Keys issued together
fall in adjacent buckets, so even a large batch of recent keys scans only a small part of a table.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    pmod,
    regexp_replace,
    right,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimsieve.functions.names import make_temp_column_names

BUCKET_COLUMN = "_range_slot"
NUM_HASH_BUCKETS = 1024

# Maximum number of ranges in a filter. Beyond this, ranges are merged across the narrowest gaps.
_MAX_RANGES = 64

# A gap is also scanned if it is this many times narrower than the total scanned width. Excluding
# it would save very little, and too many gaps make a filter too long for the JVM to compile.
_NEGLIGIBLE_GAP = 4 * _MAX_RANGES

# Maximum number of ranges collected to the driver. Beyond this, nearby ranges are merged first.
_MOST_COLLECTED = 8192


def hash_bucket(key: str) -> Column:
    """Hash the key into one of `NUM_HASH_BUCKETS` buckets."""
    return pmod(xxhash64(key), lit(NUM_HASH_BUCKETS))


def serial_bucket(key: str) -> Column:
    """Parse the key's last 18 digits as an integer, falling back to a hash if it has no digits.

    Unlike lexicographic ordering, this keeps `CLM1000000` next to `CLM999999`.
    """
    digits = right(regexp_replace(col(key).cast("string"), "[^0-9]+", ""), lit(18))
    return coalesce(nullif(digits, lit("")).cast("long"), xxhash64(key))


def with_bucket_field(schema: StructType | str) -> StructType:
    """Return the schema with the bucket column that `cluster_by_bucket` appends."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(list(fields)).add(BUCKET_COLUMN, "long")


def cluster_by_bucket(rows: DataFrame, slot: Column) -> DataFrame:
    """Add the bucket column and sort by it for writing. A skewed bucket spans multiple files."""
    [salt_col] = make_temp_column_names(rows, "origin")
    bucketed_df = rows.withColumns(
        {BUCKET_COLUMN: slot, salt_col: spark_partition_id()}
    )
    return (
        bucketed_df.repartitionByRange(BUCKET_COLUMN, salt_col)
        .drop(salt_col)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(keys_df: DataFrame, slot: Column) -> Column:
    """Build a predicate on clustered rows that matches at least the buckets of `keys_df`."""
    return build_range_filter(
        keys_df.select(slot.alias("low")).withColumn("high", col("low"))
    )


def is_bucket_filter_exact(keys_df: DataFrame) -> bool:
    """Return whether `keys_df` is small enough that `build_bucket_filter` matches no other bucket."""
    return keys_df.limit(_MAX_RANGES + 1).count() <= _MAX_RANGES


def build_range_filter(ranges_df: DataFrame) -> Column:
    """Build a predicate on clustered rows that matches at least each `low` to `high` bucket range."""
    for ignored_bits in range(0, 64, 7):
        merged_df = ranges_df.groupBy(shiftright("low", ignored_bits)).agg(
            F.min("low"), F.max("high")
        )
        if (
            len(ranges := sorted(merged_df.limit(_MOST_COLLECTED + 1).collect()))
            <= _MOST_COLLECTED
        ):
            break
    if not ranges:
        return lit(False)
    _, lows, highs = zip(*ranges)
    running_max = list(itertools.accumulate(highs, max))
    gaps = [
        (start, end) for start, end in zip(running_max, lows[1:]) if end - start > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    scan_width = (
        running_max[-1]
        - lows[0]
        + 1
        - sum(end - start - 1 for start, end in widest_gaps)
    )
    skipped_gaps = sorted(
        gap for gap in widest_gaps if (gap[1] - gap[0]) * _NEGLIGIBLE_GAP > scan_width
    )
    predicate = _exclude_gaps_sql(
        skipped_gaps,
        f"{BUCKET_COLUMN} >= {lows[0]} AND {BUCKET_COLUMN} <= {running_max[-1]}",
    )
    # Always include rows that were written without a bucket.
    return expr(f"{predicate} OR {BUCKET_COLUMN} IS NULL")


def _exclude_gaps_sql(gaps: Sequence[tuple[int, int]], bound_sql: str) -> str:
    """Build a binary-search SQL predicate for buckets within a bound and outside the sorted gaps."""
    if not gaps:
        return bound_sql
    middle = len(gaps) // 2
    start, end = gaps[middle]
    lower_sql = _exclude_gaps_sql(gaps[:middle], f"{BUCKET_COLUMN} <= {start}")
    upper_sql = _exclude_gaps_sql(gaps[middle + 1 :], f"{BUCKET_COLUMN} >= {end}")
    return f"{bound_sql} AND ({lower_sql} OR {upper_sql})"
