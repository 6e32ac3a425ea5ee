"""Arithmetic that gives missing amounts and empty groups one meaning across the library."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(amount: ColumnOrName) -> Column:
    """Return true for a finite amount, false for NaN and infinities, and null for null."""
    return F.abs(as_column(amount).cast("double")) < math.inf


def is_positive(amount: ColumnOrName) -> Column:
    """Return true for a finite amount greater than zero."""
    return (as_column(amount) > 0) & is_finite(amount)


def finite_or_null(amount: ColumnOrName) -> Column:
    """Cast the amount to double, replacing NaN and infinities with null.

    Spark orders NaN above every number, so without this guard it would be flagged and sorted first.
    """
    return when(is_finite(amount), as_column(amount).cast("double"))


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum finite amounts, optionally filtered by `where`; return 0 if there are none."""
    values = (
        finite_or_null(amount)
        if where is None
        else when(as_column(where), finite_or_null(amount))
    )
    return coalesce(F.sum(values), lit(0.0))


def sum_counts(count: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by `where`; return 0 if there are none."""
    values = count if where is None else when(as_column(where), as_column(count))
    return coalesce(F.sum(values), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def null_to_false(condition: ColumnOrName) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def log_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Return the logarithmic bucket index of a finite value.

    Indices increase with the value, and each bucket has a relative width of about 1 / `resolution`.
    """
    # The logarithm of the smallest double is -744.4, so the offset keeps magnitudes positive.
    magnitude = coalesce(log(F.abs(value)) + 750, lit(0.0))
    return floor(signum(value) * magnitude * resolution)


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion; null if there are no trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z * z / 4)
    low = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    high = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return when(trials > 0, low), when(trials > 0, high)
