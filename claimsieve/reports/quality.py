"""Validation and enrichment of claims using their dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from claimsieve.functions.measures import finite_or_null, safe_divide
from claimsieve.operators.lookup import attach_all, membership_lookup
from claimsieve.schema import AGE_RANGE, AMOUNT_STEP, GENDERS, MIN_AMOUNT

_MEMBER_DETAILS = {name: f"member_{name}" for name in ("employer_id", "age", "gender")}


def quality_report(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    employers: DataFrame,
    category_costs: DataFrame,
) -> DataFrame:
    """Return the count and share of rows failing each quality check. A row may fail several."""
    member_lookup = _member_details(members).withColumn("known_patient", lit(True))
    joined = attach_all(
        claims,
        (member_lookup, ["patient_id"]),
        membership_lookup(providers, "provider_id", "known_provider"),
        membership_lookup(employers, "employer_id", "known_employer"),
        membership_lookup(category_costs, "diagnosis_category", "known_category"),
    )

    checks = _row_checks()
    distinct_claim_count = claims.agg(count_distinct("claim_id")).scalar()
    return (
        joined.agg(
            count("*").alias("rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .withColumn("repeated_row", col("rows") - distinct_claim_count)
        .unpivot("rows", ["repeated_row", *checks], "check_name", "failed_rows")
        .select(
            "check_name",
            "failed_rows",
            safe_divide("failed_rows", "rows").alias("failed_share"),
        )
    )


def enrich_claims(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
) -> DataFrame:
    """Join member, provider and tariff details to each claim, with nulls for unmatched keys.

    `tariff_z` is the amount's z-score, based on the tariff's mean and standard deviation.
    """
    enriched = attach_all(
        claims,
        (_member_details(members), ["patient_id"]),
        (
            providers.select("provider_id", "provider_name", "provider_kind"),
            ["provider_id"],
        ),
        (category_costs, ["diagnosis_category"]),
    )
    tariff_deviation = finite_or_null("claim_amount") - col("mean_cost")
    return enriched.withColumn("tariff_z", try_divide(tariff_deviation, "std_cost"))


def _member_details(members: DataFrame) -> DataFrame:
    return members.select("patient_id", *_MEMBER_DETAILS).withColumnsRenamed(
        _MEMBER_DETAILS
    )


def _row_checks() -> dict[str, Column]:
    """Return each check's failure condition. Only the `missing_` checks fail on null or NaN."""
    amount = finite_or_null("claim_amount")
    return {
        "missing_key": (
            isnull("patient_id") | isnull("provider_id") | isnull("diagnosis_category")
        ),
        "missing_amount": amount.isNull(),
        "missing_visit": isnull("visit_date"),
        "low_amount": amount < MIN_AMOUNT,
        "unrounded_amount": amount % AMOUNT_STEP != 0,
        "bad_age": ~col("age").between(*AGE_RANGE),
        "bad_gender": ~col("gender").isin(*GENDERS),
        "early_report": col("report_date") < col("visit_date"),
        "unknown_patient": isnotnull("patient_id") & isnull("known_patient"),
        "unknown_provider": isnotnull("provider_id") & isnull("known_provider"),
        "unknown_employer": isnotnull("employer_id") & isnull("known_employer"),
        "unknown_category": isnotnull("diagnosis_category") & isnull("known_category"),
        "member_mismatch": greatest(
            *[
                col(claim_col) != col(member_col)
                for claim_col, member_col in _MEMBER_DETAILS.items()
            ]
        ),
    }
