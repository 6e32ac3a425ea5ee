"""Cutoff dates used by the predefined queries."""

from datetime import date

# Visits before this date form the training set; visits on or after it form the holdout set.
HOLDOUT_START = date(2026, 1, 1)

# As-of date for claims reserving.
VALUATION_DATE = date(2026, 6, 30)

QUARTER_ENDS = (
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
    date(2026, 3, 31),
    date(2026, 6, 30),
)
