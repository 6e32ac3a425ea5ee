"""Claim reporting lags and incurred but not reported (IBNR) reserve estimates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    product,
    sequence,
    when,
)

from claimsieve.functions.measures import is_positive, safe_divide, sum_counts, total
from claimsieve.functions.periods import month_start, calendar_months_between
from claimsieve.sources.tables import deduplicate_claims


def delay_triangle(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Build a development triangle of claim counts and cumulative amounts by visit month and lag.

    Includes deduplicated claims with a positive amount that were reported between the visit date
    and the valuation date. Every lag up to the valuation month has a row, even without claims.
    """
    eligible_claims = claims.filter(
        is_positive("claim_amount")
        & col("report_date").between(col("visit_date"), lit(valuation_date))
    )
    reported = (
        deduplicate_claims(eligible_claims, "claim_amount", "visit_date", "report_date")
        .groupBy(
            month_start("visit_date").alias("visit_month"),
            calendar_months_between("visit_date", "report_date").alias("delay"),
        )
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    )
    lags = sequence(lit(0), calendar_months_between("visit_month", lit(valuation_date)))
    matches_lag = col("delay") == col("lag_months")
    cumulative_window = Window.partitionBy("visit_month").orderBy("lag_months")
    return (
        reported.withColumn("lag_months", explode(lags))
        .groupBy("visit_month", "lag_months")
        .agg(
            sum_counts("claims", where=matches_lag).alias("claim_count"),
            total("amount", where=matches_lag).alias("reported_amount"),
        )
        .withColumn(
            "cumulative_amount", F.sum("reported_amount").over(cumulative_window)
        )
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Estimate the IBNR amount per visit month of a `delay_triangle` by the chain-ladder method.

    Assumes that each month develops at the same rate as earlier months did at the same lag.
    """
    lag_window = Window.partitionBy("visit_month").orderBy("lag_months")
    cells = triangle.withColumn("growth", lead("reported_amount").over(lag_window))
    has_next_lag = col("growth").isNotNull()
    # One row per lag. At most one visit month has its latest cell at that lag.
    lag_factors = cells.groupBy("lag_months").agg(
        (
            1
            + safe_divide(
                total("growth"), total("cumulative_amount", where=has_next_lag)
            )
        ).alias("step"),
        F.max(when(~has_next_lag, col("visit_month"))).alias("visit_month"),
        total("cumulative_amount", where=~has_next_lag).alias("reported_amount"),
    )
    # A month's development factor is the product of the age-to-age factors from its current lag on.
    is_current_lag = col("age") == col("lag_months")
    return (
        lag_factors.withColumn("age", explode(sequence(lit(0), "lag_months")))
        .groupBy("age")
        .agg(
            F.max(when(is_current_lag, col("visit_month"))).alias("visit_month"),
            total("reported_amount", where=is_current_lag).alias("reported_amount"),
            product("step").alias("development_factor"),
        )
        .drop("age")
        .filter(col("visit_month").isNotNull())
        .withColumn(
            "ultimate_amount", col("reported_amount") * col("development_factor")
        )
        .withColumn(
            "unreported_amount", col("ultimate_amount") - col("reported_amount")
        )
    )
