"""Sorting, row numbering and top-k operators that never send a large table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from claimsieve.functions.measures import ColumnOrName
from claimsieve.functions.names import columns_except, make_temp_column_names
from claimsieve.sources.workspace import fits_broadcast, materialize

# A report of up to this many rows is small enough to sort in a single task.
_SMALL_REPORT_ROWS = 250_000


def range_sort(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Like `orderBy`, but spread large runs of ties, such as duplicates, across partitions."""
    return _range_partition_and_sort(df, order_by, is_stored=False)


def with_row_numbers(
    df: DataFrame, *order_by: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Append `position`: consecutive row numbers starting at 1, in the given order.

    `within` names non-null grouping columns; numbering restarts for each group. An existing
    `position` column is replaced, and all other columns are preserved regardless of name.

    The rows are range-partitioned, sorted and materialized, so a task retry cannot renumber them.
    A row's position is its position in its partition plus the sizes of the preceding partitions.
    """
    return _number_range_partitions(range_sort(df, *within, *order_by), within)


def materialize_with_row_numbers(
    df: DataFrame, *order_by: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Like `with_row_numbers`, for inputs that are expensive to compute and often small.

    Materializing first saves a shuffle for large reports and lets small ones skip range partitioning.
    """
    materialized_df = materialize(df)
    if (
        not fits_broadcast(materialized_df)
        or materialized_df.count() > _SMALL_REPORT_ROWS
    ):
        return _number_range_partitions(
            _range_partition_and_sort(
                materialized_df, [*within, *order_by], is_stored=True
            ),
            within,
        )
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return materialized_df.select(
        *columns_except(materialized_df, "position"),
        position.cast("long").alias("position"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], *, is_stored: bool
) -> DataFrame:
    [salt_col] = make_temp_column_names(df, "origin")
    df = df.withColumn(salt_col, spark_partition_id())
    # Sampling range boundaries takes an extra pass. Shuffling first avoids recomputing the input.
    df = df if is_stored else df.hint("rebalance")
    return (
        df.repartitionByRange(*order_by, salt_col)
        .drop(salt_col)
        .sortWithinPartitions(*order_by)
    )


def _number_range_partitions(df: DataFrame, within: Sequence[str]) -> DataFrame:
    temp_cols = make_temp_column_names(df, "range", "serial", "rows", "first", "shift")
    partition_col, id_col, count_col, min_id_col, offset_col = temp_cols
    id_exprs = {
        partition_col: spark_partition_id(),
        id_col: monotonically_increasing_id(),
    }
    indexed_df, group_cols = ensure_group_keys(df.withColumns(id_exprs), within)
    indexed_df = materialize(indexed_df)
    partition_stats = indexed_df.groupBy(*group_cols, partition_col).agg(
        count("*").alias(count_col), F.min(id_col).alias(min_id_col)
    )
    offset = (
        block_row_offset(count_col, partition_col, group_cols) + 1 - col(min_id_col)
    )
    offsets_df = materialize(
        partition_stats.select(*within, partition_col, offset.alias(offset_col))
    )
    position = (col(id_col) + col(offset_col)).alias("position")
    return indexed_df.join(offsets_df, [*within, partition_col]).select(
        *columns_except(df, "position"), position
    )


def top_k_per_group(
    df: DataFrame, k: int, within: str, *order_by: ColumnOrName
) -> DataFrame:
    """Return the first `k` rows of each group, with their `position` in the group.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its local
    top `k` per group before the shuffle, so a skewed group costs no more than any other.
    """
    position = row_number().over(Window.partitionBy(within).orderBy(*order_by))
    ranked_df = df.withColumn("position", position).filter(col("position") <= k)
    return ranked_df.withColumn("position", col("position").cast("long"))


def ensure_group_keys(
    df: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return `df` and its grouping columns, adding a constant group key if `within` is empty."""
    if within:
        return df, list(within)
    [constant_col] = make_temp_column_names(df, "whole")
    return df.withColumn(constant_col, lit(True)), [constant_col]


def block_row_offset(
    count_col: str, block_col: str, group_cols: Sequence[str]
) -> Column:
    """Return the row count of a group's preceding blocks, given one row per group and block.

    A single task processes all of a group's blocks, so their number must not depend on the data.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(running_window) - col(count_col)
