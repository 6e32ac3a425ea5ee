"""Provider rule: flag providers whose mean claim amount is far above that of other providers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from claimsieve.functions.measures import finite_or_null, null_to_false
from claimsieve.operators.standardize import standardize
from claimsieve.rules.rule import Rule, apply_rules, select_canonical_columns
from claimsieve.rules.settings import COLUMNS, THRESHOLDS, Columns
from claimsieve.sources.workspace import materialize


def exceeds_threshold(score_col: str, threshold: float) -> Column:
    """Check whether a score is strictly above `threshold`. Low-cost providers are never flagged."""
    return null_to_false(col(score_col) > threshold)


def provider_stats(
    claims: DataFrame, *, columns: Columns = COLUMNS, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and count of finite amounts per non-null provider (and `within` group)."""
    amount = finite_or_null(columns.amount)
    return (
        claims.filter(col(columns.provider).isNotNull()).groupBy(
            columns.provider, *within
        )
        # Both columns use the same two aggregates, so downstream consumers can reuse one shuffle.
        .agg(
            try_divide(F.sum(amount), count(amount)).alias("avg_claim_amount"),
            count(amount).alias("claim_count"),
        )
    )


def score_providers(
    stats: DataFrame, z_threshold: float = THRESHOLDS.z_threshold
) -> DataFrame:
    """Append `z_score` and `flagged_provider` to `provider_stats`, weighting providers equally."""
    scored = standardize(stats, "avg_claim_amount", "z_score")
    return scored.withColumn(
        "flagged_provider", exceeds_threshold("z_score", z_threshold)
    )


def fit_provider_scores(
    claims: DataFrame, *, columns: Columns = COLUMNS, above: float | None = None
) -> DataFrame:
    """Materialize the `provider_z_score` lookup table, keeping only scores over `above` if set."""
    amounts = select_canonical_columns(claims, columns, "provider", "amount")
    scored = score_providers(provider_stats(amounts))
    if above is not None:
        scored = scored.filter(exceeds_threshold("z_score", above))
    scores = scored.select(COLUMNS.provider, "z_score")
    return materialize(scores.toDF(columns.provider, "provider_z_score"))


def provider_rule(
    scores: DataFrame, z_threshold: float, columns: Columns = COLUMNS
) -> Rule:
    """Build the rule that appends the fitted `provider_z_score` and `flagged_provider`."""
    is_outlier = exceeds_threshold("provider_z_score", z_threshold)
    return Rule(scores, columns.provider, "flagged_provider", is_outlier)


def flag_provider_outliers(
    claims: DataFrame,
    z_threshold: float = THRESHOLDS.z_threshold,
    *,
    columns: Columns = COLUMNS
) -> DataFrame:
    """Flag all claims from providers whose mean amount has a z-score above the threshold.

    The score is null and the flag is false if the provider is null, the provider has no amounts,
    or the provider means have zero variance.
    """
    scores = fit_provider_scores(claims, columns=columns)
    return apply_rules(claims, provider_rule(scores, z_threshold, columns))
