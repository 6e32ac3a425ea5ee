"""Approximate reports built on mergeable sketches, whose size does not grow with group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from claimsieve.functions.measures import finite_or_null, is_finite
from claimsieve.functions.periods import month_start, quarter_start
from claimsieve.operators.lookup import matching
from claimsieve.operators.quantiles import QUARTILES
from claimsieve.reports.selection import expand_by_employer_list
from claimsieve.rules.amount import fences, is_outside_fences
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.workspace import materialize


def approx_category_fences(
    claims: DataFrame,
    iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
    rank_error: float = 0.0004,
) -> DataFrame:
    """Compute per-category fences from approximate quartiles, with exact outlier counts.

    A quartile's rank is off by at most `rank_error` times the number of amounts.
    """
    valid_claims = claims.filter(
        isnotnull("diagnosis_category") & is_finite("claim_amount")
    )
    approx_quartiles = percentile_approx(
        "claim_amount", list(QUARTILES.values()), round(1 / rank_error)
    )
    fitted_fences = materialize(
        valid_claims.groupBy("diagnosis_category")
        .agg(
            count("*").alias("amount_count"),
            *[
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
        )
        .withColumns(fences(iqr_multiplier))
    )
    outlier_counts = (
        matching(valid_claims, fitted_fences, "diagnosis_category")
        .groupBy("diagnosis_category")
        .agg(count_if(is_outside_fences("claim_amount")).alias("outlier_count"))
    )
    return fitted_fences.join(outlier_counts, "diagnosis_category")


def approx_provider_profiles(claims: DataFrame, rank_error: float = 0.004) -> DataFrame:
    """Compute each provider's claim count, distinct patients and amount percentiles in one shuffle.

    Patient counts are estimates with a standard error of 1.6%. Percentiles are approximate, as in
    `approx_category_fences`.
    """
    percentiles = percentile_approx(
        finite_or_null("claim_amount"), [0.5, 0.95], round(1 / rank_error)
    )
    return (
        claims.filter(isnotnull("provider_id"))
        .groupBy("provider_id")
        .agg(
            count("*").alias("claim_count"),
            hll_sketch_estimate(_patient_sketch(precision=12)).alias("approx_patients"),
            percentiles[0].alias("median_amount"),
            percentiles[1].alias("p95_amount"),
        )
    )


def patient_summaries(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a patient HLL sketch (max 16 kB) per employer and visit month."""
    return (
        claims.dropna(subset=["patient_id", "visit_date"])
        .groupBy("employer_id", month_start("visit_date").alias("visit_month"))
        .agg(
            count("*").alias("claim_count"),
            _patient_sketch(precision=14).alias("patients"),
        )
    )


def approx_patients_by_filter(
    summaries: DataFrame, saved_filters: DataFrame
) -> DataFrame:
    """Roll up `patient_summaries` to claim and distinct patient counts per filter and quarter.

    A patient seen in several months or under several employers is counted once. The estimate has a
    standard error of 0.8%. The filters' `only_flagged` option is ignored.
    """
    return (
        expand_by_employer_list(summaries, saved_filters)
        .groupBy("filter_id", quarter_start("visit_month").alias("visit_quarter"))
        .agg(
            F.sum("claim_count").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def _patient_sketch(precision: int) -> Column:
    # Hash the ids first: the HLL sketch ignores empty strings, which are valid ids here.
    patient_hash = when(isnotnull("patient_id"), xxhash64("patient_id"))
    return hll_sketch_agg(patient_hash, precision)
