"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task, so this operator reduces
the input first. It builds a histogram over the cells of a coarse grid. Only the few cells that
contain a target rank retain their values; each range between them is collapsed into a single
weighted point, which preserves the target ranks. This is repeated on finer grids while any retained
cell exceeds the row limit. Only cell counts and retained values are shuffled.
"""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, percentile, when

from claimsieve.functions.measures import is_finite, log_bucket
from claimsieve.operators.lookup import matching
from claimsieve.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

# The first grid covers all doubles in under 100,000 cells. Each later grid splits a cell into
# 32,768, and a cell of the last holds at most about 260,000 distinct doubles, bounding task size.
_RESOLUTIONS = (2**5, 2**20, 2**35)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    known_rows: int | None = None,
    cell_limit: int = 250_000,
) -> DataFrame:
    """Return one row per group, with its `value_count` and a column for each named quantile.

    A quantile is interpolated linearly at zero-based position (n - 1) p of the sorted values
    (definition 7 of Hyndman and Fan, 1996). Rows with a null key or without a finite value are
    skipped. `weight` names a column of frequency weights. A cell with more than `cell_limit` rows
    is refined further; the limit never changes the result.

    `df` is scanned twice, and the first pass runs eagerly when this function is called. That pass
    is skipped if `known_rows`, an upper bound on the rows per group, is within the limit.
    """
    points = (
        df.filter(is_finite(value_col))
        .dropna(subset=list(group_cols))
        .select(
            *group_cols,
            col(value_col).cast("double").alias("_value"),
            (col(weight) if weight else lit(1)).cast("long").alias("_weight"),
        )
    )
    is_small = known_rows is not None and known_rows <= cell_limit
    for resolution in () if is_small else _RESOLUTIONS:
        binned_df = points.withColumn("_cell", log_bucket("_value", resolution))
        compressed_cells = materialize(
            _compress_cells(binned_df, group_cols, quantiles.values())
        )
        retained_cells = compressed_cells.filter("_is_kept")
        points = (
            matching(
                binned_df,
                retained_cells.select(*group_cols, "_cell"),
                *group_cols,
                "_cell",
            )
            .drop("_cell")
            .unionByName(compressed_cells.select(*group_cols, "_value", "_weight"))
        )
        if retained_cells.filter(col("_rows") > cell_limit).isEmpty():
            break
        points = materialize(
            points.groupBy(*group_cols, "_value").agg(F.sum("_weight").alias("_weight"))
        )

    percentiles = percentile("_value", list(quantiles.values()), col("_weight"))
    return points.groupBy(*group_cols).agg(
        F.sum("_weight").alias("value_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
    )


def _compress_cells(
    binned_df: DataFrame, group_cols: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return one row for each retained cell (`_is_kept`) and for each group's last cell.

    `_weight` counts the values collapsed into the cell's minimum `_value`: those since the
    previous retained cell, plus the cell's own values unless it is retained.
    """
    cell_window = Window.partitionBy(*group_cols).orderBy("_cell")
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = col("_weight")
    cumulative_weight = col("_through")
    total_weight = col("_total")
    # Interpolation needs both adjacent ranks, so extend each cell's range by one rank on each side.
    positions = [(total_weight - 1) * probability for probability in probabilities]
    contains_rank = [
        (cumulative_weight - weight - 1 < position) & (position < cumulative_weight)
        for position in positions
    ]
    weight_since_previous = cumulative_weight - lag("_through", default=0).over(
        cell_window
    )
    return (
        binned_df.groupBy(*group_cols, "_cell")
        .agg(
            F.min("_value").alias("_value"),
            F.sum("_weight").alias("_weight"),
            count("*").alias("_rows"),
        )
        .withColumns(
            {
                "_through": F.sum(weight).over(running_window),
                "_total": F.sum(weight).over(group_window),
            }
        )
        .withColumn("_is_kept", functools.reduce(operator.or_, contains_rank))
        .filter(col("_is_kept") | (cumulative_weight == total_weight))
        .withColumn(
            "_weight",
            weight_since_previous - when(col("_is_kept"), weight).otherwise(0),
        )
        .drop("_through", "_total")
    )
