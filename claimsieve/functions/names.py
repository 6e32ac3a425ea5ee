"""Helpers for quoting column names and avoiding collisions with input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class TempColumnNames:
    """Generate temporary column names not used by the given DataFrames, ignoring case.

    Operators drop only the names recorded in `given`, so they never drop a caller's column.
    """

    def __init__(self, *dfs: DataFrame) -> None:
        self._taken = {name.lower() for df in dfs for name in df.columns}
        self.given: list[str] = []

    def new(self, base_name: str) -> str:
        """Return a name distinct from the input columns and all previously generated names."""
        name = f"_{base_name}"
        while name.lower() in self._taken:
            name += "_"
        self._taken.add(name.lower())
        self.given.append(name)
        return name


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return an unused column name for each base name."""
    return list(map(TempColumnNames(df).new, base_names))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` in order, except those whose lowercase name is in `excluded`."""
    return [named(name) for name in df.columns if name.lower() not in excluded]
