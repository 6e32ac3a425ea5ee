"""Variants of the provider rule, and case files for providers with flagged claims."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from claimsieve.functions.measures import (
    finite_or_null,
    null_to_false,
    is_finite,
    is_positive,
    total,
)
from claimsieve.functions.periods import quarter_start
from claimsieve.operators.lookup import attach
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.operators.quantiles import exact_quantiles
from claimsieve.operators.standardize import moments, standard_score, standardize
from claimsieve.reports.worklist import worklist_sort_order
from claimsieve.rules.provider import exceeds_threshold, provider_stats
from claimsieve.rules.scoring import FittedRules
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import materialize

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745


def casemix_zscores(
    claims: DataFrame, z_threshold: float = THRESHOLDS.z_threshold
) -> DataFrame:
    """Compute case-mix-adjusted provider z-scores from the ratio of billed to expected cost.

    A claim's expected cost is its category mean, so an expensive specialty is not mistaken for
    overbilling. Only claims with a positive amount, a provider and a category are included.
    """
    billing = materialize(
        claims.dropna(subset=["provider_id", "diagnosis_category"])
        .filter(is_positive("claim_amount"))
        .groupBy("provider_id", "diagnosis_category")
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("billed"))
    )
    category_means = billing.groupBy("diagnosis_category").agg(
        (F.sum("billed") / F.sum("claims")).alias("category_mean")
    )
    providers = (
        attach(billing, materialize(category_means), "diagnosis_category")
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("billed").alias("billed_amount"),
            F.sum(col("claims") * col("category_mean")).alias("expected_amount"),
        )
        .withColumn("cost_ratio", try_divide("billed_amount", "expected_amount"))
    )
    scored = standardize(providers, "cost_ratio", "z_score")
    return scored.withColumn("flagged", exceeds_threshold("z_score", z_threshold))


def peer_group_scores(
    claims: DataFrame, providers: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute the modified z-score of each provider's mean amount within its `provider_kind`.

    The score (Iglewicz and Hoaglin, 1993) uses the median and the median absolute deviation, so
    other outliers cannot mask a provider. Providers of unknown kind form one peer group.
    """

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_quantiles(df, ["peer_group"], value_col, {output_col: 0.5})
        return attach(df, materialize(medians.drop("value_count")), "peer_group")

    peers = materialize(
        _provider_means(claims)
        .join(providers, "provider_id", "left")
        .select(
            "provider_id",
            coalesce("provider_kind", lit("unknown")).alias("peer_group"),
            "avg_claim_amount",
        )
    )
    deviation = col("avg_claim_amount") - col("peer_median")
    peers_with_median = with_median(peers, "avg_claim_amount", "peer_median")
    return (
        with_median(
            peers_with_median.withColumn("distance", F.abs(deviation)),
            "distance",
            "peer_mad",
        )
        .drop("distance")
        .withColumn("robust_z", try_divide(_NORMAL_MAD * deviation, "peer_mad"))
        .withColumn("flagged", exceeds_threshold("robust_z", threshold))
    )


def quarterly_zscores(
    claims: DataFrame, z_threshold: float = THRESHOLDS.z_threshold
) -> DataFrame:
    """Apply the provider rule per visit quarter and mark newly flagged providers."""
    valid_claims = claims.filter(isnotnull("visit_date") & is_finite("claim_amount"))
    stats = provider_stats(
        valid_claims.withColumn("visit_quarter", quarter_start("visit_date")),
        within=["visit_quarter"],
    )
    provider_window = Window.partitionBy("provider_id").orderBy("visit_quarter")
    is_consecutive = lag("visit_quarter").over(provider_window) == add_months(
        "visit_quarter", -3
    )
    return (
        standardize(
            materialize(stats), "avg_claim_amount", "z_score", within="visit_quarter"
        )
        .select(
            "provider_id", "visit_quarter", "claim_count", "avg_claim_amount", "z_score"
        )
        .withColumn(
            "previous_z", when(is_consecutive, lag("z_score").over(provider_window))
        )
        .withColumn("flagged", exceeds_threshold("z_score", z_threshold))
        .withColumn(
            "newly_flagged",
            col("flagged") & ~exceeds_threshold("previous_z", z_threshold),
        )
    )


def remove_outliers_iteratively(
    claims: DataFrame, z_threshold: float = THRESHOLDS.z_threshold
) -> DataFrame:
    """Reapply the provider rule, excluding providers already flagged, until no outliers remain.

    This exposes outliers masked by larger ones. `removed_round` is the iteration that removed a
    provider and `z_score` is its score then. Remaining providers get their final iteration's score.

    Each iteration removes the highest means, so three scalars define the remaining providers.
    An iteration is therefore one aggregation over the materialized means, with no extra writes.
    """
    mean_col = "avg_claim_amount"
    means = materialize(_provider_means(claims))

    def is_outlier(stats: Column) -> Column:
        return null_to_false(standard_score(mean_col, stats) > z_threshold)

    iteration_stats: list[Column] = []
    remaining = means
    while True:
        (mean, stddev), max_mean = remaining.agg(
            moments(mean_col), F.max(mean_col)
        ).first()
        iteration_stats.append(
            struct(
                lit(len(iteration_stats) + 1).alias("number"),
                lit(mean).cast("double").alias("mean"),
                lit(stddev).cast("double").alias("deviation"),
            )
        )
        if not stddev or not (max_mean - mean) / stddev > z_threshold:
            break
        remaining = means.filter(
            (col(mean_col) < max_mean) & ~is_outlier(iteration_stats[-1])
        )

    return means.withColumn(
        "caught", get(F.filter(array(*iteration_stats), is_outlier), 0)
    ).select(
        "provider_id",
        mean_col,
        col("caught.number").alias("removed_round"),
        standard_score(mean_col, coalesce("caught", iteration_stats[-1])).alias(
            "z_score"
        ),
    )


def build_case_files(
    claims: DataFrame, rules: FittedRules, max_examples: int = 3
) -> DataFrame:
    """Summarize each provider with flagged claims: burst patients, excess amount and examples.

    Excess is the amount above the upper fence. `top_claims` lists the largest flagged claims' ids.
    """
    provider_claims = claims.dropna(subset=["provider_id"])
    excess = finite_or_null("claim_amount") - col("upper_bound")
    flagged = materialize(
        rules.apply(provider_claims)
        .filter("is_flagged")
        .select(
            "provider_id",
            "provider_z_score",
            "claim_id",
            "claim_amount",
            when(col("flagged_frequency"), col("patient_id")).alias("burst_patient"),
            when(excess > 0, excess).alias("excess"),
        )
    )
    flagged_stats = flagged.groupBy("provider_id").agg(
        F.max("provider_z_score").alias("provider_z_score"),
        count("*").alias("flagged_count"),
        count_distinct("burst_patient").alias("burst_patients"),
        total("excess").alias("excess_amount"),
    )
    distinct_flagged = deduplicate_claims(flagged, "provider_id", "claim_amount")
    sorted_claim_ids = sort_array(collect_list(struct("position", "claim_id")))[
        "claim_id"
    ]
    top_claims = (
        top_k_per_group(
            distinct_flagged, max_examples, "provider_id", *worklist_sort_order()
        )
        .groupBy("provider_id")
        .agg(array_join(sorted_claim_ids, ",").alias("top_claims"))
    )
    claim_counts = provider_claims.groupBy("provider_id").agg(
        count("*").alias("claim_count")
    )
    return (
        flagged_stats.join(top_claims, "provider_id")
        .join(claim_counts, "provider_id")
        .select(
            "provider_id",
            "provider_z_score",
            "claim_count",
            "flagged_count",
            "burst_patients",
            "excess_amount",
            "top_claims",
        )
    )


def _provider_means(claims: DataFrame) -> DataFrame:
    valid_claims = claims.filter(is_finite("claim_amount"))
    return provider_stats(valid_claims).select("provider_id", "avg_claim_amount")
