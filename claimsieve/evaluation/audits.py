"""Sample claims for manual audit and use the verdicts as a proxy for ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from claimsieve.functions.measures import wilson_interval
from claimsieve.functions.text import NO_LABEL
from claimsieve.operators.lookup import matching
from claimsieve.operators.sampling import exact_sample
from claimsieve.rules.scoring import FittedRules, fired_rules
from claimsieve.rules.settings import RULE_FLAGS
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import materialize


def sample_claims_for_audit(
    scored: DataFrame,
    *,
    flagged_one_in: int = 20,
    unflagged_one_in: int = 100,
    seed: int = 42
) -> DataFrame:
    """Sample distinct claims for audit, stratified by the combination of fired rules.

    Unflagged claims are also sampled, at a lower rate, to measure false negatives. Sample sizes
    round up. `weight` is the number of claims that each sampled claim represents.
    """

    def get_sample_size(population: Column) -> Column:
        one_in = when(col("stratum") == NO_LABEL, unflagged_one_in).otherwise(
            flagged_one_in
        )
        return ceil(population / one_in)

    claims = materialize(
        deduplicate_claims(scored.withColumn("stratum", fired_rules()), "stratum")
    )
    sample = exact_sample(
        claims,
        ["claim_id"],
        get_sample_size,
        seed=seed,
        name="audit",
        within=["stratum"],
    )
    return sample.select(
        "stratum",
        "draw_no",
        "claim_id",
        col("population").alias("stratum_size"),
        (col("population") / col("sample_size")).alias("weight"),
    )


def latest_audit_outcomes(audits: DataFrame) -> DataFrame:
    """Return `found_fraud` from the latest conclusive audit of each claim that has one."""
    found_fraud = (col("verdict") == "fraud").alias("found_fraud")
    latest = F.max(struct("audited_at", "audit_id", found_fraud))
    return (
        audits.filter(col("verdict").isin("fraud", "clean"))
        .groupBy("claim_id")
        .agg(latest["found_fraud"].alias("found_fraud"))
    )


def audit_precision(
    claims: DataFrame, audits: DataFrame, rules: FittedRules
) -> DataFrame:
    """Compute the confirmed fraud rate of audited claims per rule, and for `any` and `none`.

    `rate_low` and `rate_high` are the bounds of the 95% confidence interval. The fitted rules are
    applied only to the audited claims.
    """
    rule_input_cols = (
        "provider_id",
        "patient_id",
        "diagnosis_category",
        "claim_amount",
    )
    audited = matching(claims, materialize(latest_audit_outcomes(audits)), "claim_id")
    audited = materialize(deduplicate_claims(audited, *rule_input_cols, "found_fraud"))
    groups = {rule: col(flag) for rule, flag in RULE_FLAGS.items()}
    groups |= {"any": col("is_flagged"), "none": ~col("is_flagged")}
    group_counts = [
        struct(
            lit(name).alias("rule"),
            count_if(in_group).alias("audited"),
            count_if(in_group & col("found_fraud")).alias("confirmed"),
        )
        for name, in_group in groups.items()
    ]
    rate = try_divide("confirmed", "audited")
    low, high = wilson_interval(col("confirmed"), col("audited"))
    return (
        rules.apply(audited)
        .agg(array(*group_counts).alias("groups"))
        .select(inline("groups"))
        .withColumns({"fraud_rate": rate, "rate_low": low, "rate_high": high})
    )
