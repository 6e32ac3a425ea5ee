"""Date helpers for calendar months and quarters."""

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, year

from claimsieve.functions.measures import ColumnOrName


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date_col, "quarter")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
