"""Variants of the amount outlier rule, and duplicate billing detection."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)

from claimsieve.functions.measures import is_finite, is_positive, sum_counts
from claimsieve.functions.periods import month_start
from claimsieve.operators.lookup import attach, matching
from claimsieve.operators.quantiles import QUARTILES, exact_quantiles
from claimsieve.rules.amount import fences, is_outside_fences
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.workspace import materialize

_CATEGORY = "diagnosis_category"

# Claims that match on all of these columns bill the same visit.
VISIT_KEY = ("patient_id", "provider_id", _CATEGORY, "visit_date", "claim_amount")


def rolling_fences(
    claims: DataFrame,
    months: int = 6,
    iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
) -> DataFrame:
    """Count outliers per category and visit month, using IQR fences from the preceding `months`.

    The fences track price drift, and a month never affects its own or earlier fences.
    """
    group_keys = [_CATEGORY, "visit_month"]
    amount_counts = _amount_counts(
        claims.withColumn("visit_month", month_start("visit_date")), *group_keys
    )
    target_months = array(
        *[add_months("visit_month", offset) for offset in range(1, months + 1)]
    )
    baselines = amount_counts.withColumn("visit_month", explode(target_months))
    quartiles = exact_quantiles(
        baselines, group_keys, "claim_amount", QUARTILES, weight="claims"
    )
    amount = col("claim_amount")
    return (
        attach(
            amount_counts,
            materialize(quartiles.withColumns(fences(iqr_multiplier))),
            *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            coalesce(F.max("value_count"), lit(0)).alias("baseline_count"),
            F.max("lower_bound").alias("lower_bound"),
            F.max("upper_bound").alias("upper_bound"),
            sum_counts("claims").alias("claim_count"),
            sum_counts("claims", where=amount < col("lower_bound")).alias("low_count"),
            sum_counts("claims", where=amount > col("upper_bound")).alias("high_count"),
        )
    )


def trimmed_fences(
    claims: DataFrame, iqr_multiplier: float = THRESHOLDS.iqr_multiplier
) -> DataFrame:
    """Iteratively remove outliers and refit each category's IQR fences until convergence.

    Fraud widens the standard fences, so these are fitted on the remaining amounts only. `rounds`
    counts the iterations that removed outliers. Converged categories are excluded from later fits.
    """
    remaining = _amount_counts(claims, _CATEGORY)
    max_group_size = remaining.groupBy(_CATEGORY).count().agg(F.max("count")).first()[0]
    fits = []
    while True:
        quartiles = exact_quantiles(
            remaining,
            [_CATEGORY],
            "claim_amount",
            {"lowest": 0.0, **QUARTILES, "highest": 1.0},
            weight="claims",
            known_rows=max_group_size,
        )
        fits.append(materialize(quartiles.withColumns(fences(iqr_multiplier))))
        unconverged = fits[-1].filter(
            is_outside_fences("lowest") | is_outside_fences("highest")
        )
        if unconverged.isEmpty():
            break
        remaining = materialize(
            matching(remaining, unconverged, _CATEGORY)
            .filter(~is_outside_fences("claim_amount"))
            .select(*remaining.columns)
        )
    return (
        functools.reduce(DataFrame.unionByName, fits)
        .groupBy(_CATEGORY)
        .agg(
            (count("*") - 1).cast("int").alias("rounds"),
            min_by("lower_bound", "value_count").alias("lower_bound"),
            min_by("upper_bound", "value_count").alias("upper_bound"),
            F.min("value_count").alias("kept_count"),
            (F.max("value_count") - F.min("value_count")).alias("removed_count"),
        )
    )


def find_duplicate_billing(claims: DataFrame) -> DataFrame:
    """Return claims that rebill a visit under a different id, each with its original claim id.

    The original is the earliest reported claim. A resent row with the same id does not count.
    """
    valid_claims = claims.dropna(subset=list(VISIT_KEY)).filter(
        is_positive("claim_amount")
    )
    first_report = F.min(struct(isnull("report_date"), "report_date", "claim_id"))
    originals = materialize(
        valid_claims.groupBy(*VISIT_KEY)
        .agg(
            first_report["claim_id"].alias("original_claim_id"),
            first_report["report_date"].alias("original_report_date"),
            (F.min("claim_id") != F.max("claim_id")).alias("billed_again"),
        )
        .filter("billed_again")
    )
    return (
        matching(valid_claims, originals, *VISIT_KEY)
        .filter(col("claim_id") != col("original_claim_id"))
        .select(
            "claim_id",
            "original_claim_id",
            "provider_id",
            "claim_amount",
            datediff("report_date", "original_report_date").alias("days_later"),
        )
        .distinct()
    )


def _amount_counts(claims: DataFrame, *group_keys: str) -> DataFrame:
    """Materialize claim counts per group and amount. Amounts repeat, so this is far smaller."""
    valid_claims = claims.dropna(subset=list(group_keys)).filter(
        is_finite("claim_amount")
    )
    return materialize(
        valid_claims.groupBy(*group_keys, "claim_amount").agg(
            count("*").alias("claims")
        )
    )
