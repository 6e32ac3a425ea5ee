"""Range-based batching for processing a backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.measures import ColumnOrName, as_column


def split_by_range(
    df: DataFrame, range_col: ColumnOrName, parts: int
) -> list[DataFrame]:
    """Split `df` into ascending, equal-width ranges of a numeric column, with nulls in the last.

    Each batch is a simple range filter, so files and row groups outside its range are skipped.
    """
    if parts < 1:
        raise ValueError(f"parts must be at least 1, not {parts}")
    range_col = as_column(range_col)
    low, high = (
        bound or 0 for bound in df.agg(F.min(range_col), F.max(range_col)).first()
    )
    batches = []
    for part in range(1, parts):
        boundary = low + (high - low + 1) * part // parts
        batches.append(df.filter(range_col < boundary))
        df = df.filter((range_col >= boundary) | range_col.isNull())
    return [*batches, df]
