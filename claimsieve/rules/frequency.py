"""Frequency rule: flag patients who have ever had a burst of claims within a short time window.

Claims are pre-aggregated by patient and day before windowing, unless the patient has few claims.
The window partition is thus bounded by the number of days, even for a heavily skewed patient id.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    extract,
    isnotnull,
    lag,
    lit,
    row_number,
    to_date,
    to_timestamp_ntz,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StringType

from claimsieve.operators.salting import HotKeys
from claimsieve.rules.rule import Rule, apply_rules, select_canonical_columns
from claimsieve.rules.settings import COLUMNS, THRESHOLDS, Columns, Thresholds
from claimsieve.sources.workspace import is_large_scan, materialize


def daily_claims(
    claims: DataFrame, *extra_aggs: Column, columns: Columns = COLUMNS
) -> DataFrame:
    """Compute the `claims` count and any extra aggregates per non-null patient and visit date."""
    return (
        _filter_valid_visits(claims, columns)
        .groupBy(columns.patient, columns.visit)
        .agg(count("*").alias("claims"), *extra_aggs)
    )


def day_range_window(
    key: str, start: int, end: int, date_col: str = COLUMNS.visit
) -> WindowSpec:
    """Return a per-key range window from `start` to `end` days after the current row, inclusive."""
    return Window.partitionBy(key).orderBy(unix_date(date_col)).rangeBetween(start, end)


def burst_patients(
    claims: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    *,
    columns: Columns = COLUMNS,
) -> DataFrame:
    """Find patients with a burst, with their first burst's start date and peak window count."""
    forward_window = day_range_window(
        columns.patient, 0, thresholds.window_days, columns.visit
    )
    return (
        _partial_daily_counts(claims, columns)
        .withColumn("window_claims", F.sum("claims").over(forward_window))
        .filter(col("window_claims") >= thresholds.min_claims)
        .groupBy(columns.patient)
        .agg(
            F.min(columns.visit).alias("first_burst_start"),
            F.max("window_claims").alias("peak_claims"),
        )
    )


def fit_burst_patients(
    claims: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    *,
    columns: Columns = COLUMNS,
) -> DataFrame:
    """Materialize the rule's lookup table of patients with a burst.

    The visit column may contain dates, timestamps, or strings that parse as either.
    """
    visits = select_canonical_columns(claims, columns, "patient", "visit")
    visit_type = visits.schema[COLUMNS.visit].dataType
    if isinstance(visit_type, StringType):
        visits = visits.withColumn(COLUMNS.visit, to_timestamp_ntz(COLUMNS.visit))
    find_bursts = (
        burst_patients
        if isinstance(visit_type, DateType)
        else _timestamp_burst_patients
    )
    return materialize(
        find_bursts(visits, thresholds).select(COLUMNS.patient).toDF(columns.patient)
    )


def frequency_rule(patients: DataFrame, columns: Columns = COLUMNS) -> Rule:
    """Build the rule that appends `flagged_frequency`, given the patients with a burst."""
    flag_col = "flagged_frequency"
    return Rule(patients, columns.patient, flag_col, isnotnull(flag_col), is_rare=True)


def flag_frequency_outliers(
    claims: DataFrame,
    window_days: int = THRESHOLDS.window_days,
    min_claims: int = THRESHOLDS.min_claims,
    *,
    columns: Columns = COLUMNS,
) -> DataFrame:
    """Flag all claims of patients who ever had `min_claims` within `window_days` whole days.

    The flag also covers the patient's claims outside the burst, and those without a date.
    """
    thresholds = Thresholds(window_days=window_days, min_claims=min_claims)
    patients = fit_burst_patients(claims, thresholds, columns=columns)
    return apply_rules(claims, frequency_rule(patients, columns))


def _partial_daily_counts(claims: DataFrame, columns: Columns) -> DataFrame:
    """Count claims like `daily_claims`, but allow a day's `claims` to be split across rows.

    Pre-aggregation costs a shuffle and barely reduces a typical patient's row count, so for a large
    stored table it is applied only to hot patient keys. These are detected eagerly, at call time.
    """
    if not is_large_scan(claims):
        return daily_claims(claims, columns=columns)
    visits = _filter_valid_visits(claims, columns).select(
        columns.patient, columns.visit
    )
    unit_counts = visits.withColumn("claims", lit(1).cast("long"))
    if hot_keys := HotKeys.find(visits, xxhash64(columns.patient)):
        return hot_keys.other_rows(unit_counts).union(
            daily_claims(hot_keys.rows_of(visits), columns=columns)
        )
    return unit_counts


def _timestamp_burst_patients(visits: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find patients with a burst of timestamped visits, measuring intervals in whole elapsed days.

    A day with `min_claims` claims is already a burst, so further claims that day cannot change the
    result. Dropping them before the shuffle bounds a patient's row count by the number of days.
    """
    patient_col = COLUMNS.patient
    visit_col = COLUMNS.visit
    daily_window = Window.partitionBy(patient_col, to_date(visit_col)).orderBy(
        visit_col
    )
    patient_window = Window.partitionBy(patient_col).orderBy(visit_col)
    # Unlike `timestamp_diff`, subtracting TIMESTAMP_NTZ values is unaffected by daylight saving.
    elapsed = col(visit_col) - lag(visit_col, thresholds.min_claims - 1).over(
        patient_window
    )
    return (
        _filter_valid_visits(visits, COLUMNS)
        .withColumn("nth", row_number().over(daily_window))
        .filter(col("nth") <= thresholds.min_claims)
        .withColumn("whole_days", extract(lit("DAY"), elapsed))
        .filter(col("whole_days") <= thresholds.window_days)
        .select(patient_col)
        .distinct()
    )


def _filter_valid_visits(claims: DataFrame, columns: Columns) -> DataFrame:
    return claims.filter(
        col(columns.patient).isNotNull() & col(columns.visit).isNotNull()
    )
