"""Z-score standardization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, struct, try_divide, when

from claimsieve.functions.measures import finite_or_null
from claimsieve.operators.lookup import attach
from claimsieve.sources.workspace import materialize

# Relative differences this small are treated as floating-point error from upstream sums.
_ROUNDING_TOLERANCE = 1e-12


def moments(value_col: str) -> Column:
    """Aggregate to a struct of `mean` and sample standard `deviation` (null for constant values)."""
    has_variance = F.max(value_col) - F.min(value_col) > _ROUNDING_TOLERANCE * F.max(
        F.abs(value_col)
    )
    stddev = when(has_variance, finite_or_null(stddev_samp(value_col)))
    return struct(avg(value_col).alias("mean"), stddev.alias("deviation"))


def standard_score(value_col: str, stats: Column) -> Column:
    """Return the z-score of `value_col`, given a `stats` struct computed by `moments`."""
    return try_divide(col(value_col) - stats["mean"], stats["deviation"])


def standardize(
    df: DataFrame, value_col: str, output_col: str, within: str | None = None
) -> DataFrame:
    """Append each row's z-score, computed over all rows or per `within` group."""
    if within is None:
        with_stats = df.withColumn("_moments", df.agg(moments(value_col)).scalar())
    else:
        group_stats = df.groupBy(within).agg(moments(value_col).alias("_moments"))
        with_stats = attach(df, materialize(group_stats), within)
    return with_stats.withColumn(
        output_col, standard_score(value_col, col("_moments"))
    ).drop("_moments")
