"""Box plot statistics for claim amounts, with one box per category and amount flag.

Flagged and unflagged amounts get separate boxes, so a box's quartiles differ from those that
the amount rule fitted on the whole category.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from claimsieve.functions.measures import is_finite
from claimsieve.functions.names import make_temp_column_names
from claimsieve.operators.lookup import matching
from claimsieve.operators.quantiles import QUARTILES, exact_quantiles
from claimsieve.reports.selection import expand_by_saved_filter
from claimsieve.rules.amount import fences, is_outside_fences
from claimsieve.sources.workspace import materialize

WHISKER_IQR_MULTIPLIER = 1.5

_BOX_KEYS = ("diagnosis_category", "flagged_amount")
_FILTER_BOX_KEYS = ("filter_id", *_BOX_KEYS)


def box_stats(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Compute the count, min, max, exact quartiles and whiskers per saved filter and box."""
    claim_counts = scored.groupBy(
        "employer_id", "is_flagged", *_BOX_KEYS, "claim_amount"
    ).count()
    amount_counts = materialize(
        _plottable_claims(claim_counts, saved_filters)
        .groupBy(*_FILTER_BOX_KEYS, "claim_amount")
        .agg(F.sum("count").alias("claims"))
    )
    [max_box_rows] = (
        amount_counts.groupBy(*_FILTER_BOX_KEYS).count().agg(F.max("count")).first()
    )
    quantiles = exact_quantiles(
        amount_counts,
        _FILTER_BOX_KEYS,
        "claim_amount",
        {**QUARTILES, "median": 0.5},
        weight="claims",
        known_rows=max_box_rows or 0,
    )
    inlier_amount = when(
        ~is_outside_fences("claim_amount", **fences(WHISKER_IQR_MULTIPLIER)),
        col("claim_amount"),
    )
    return (
        matching(amount_counts, materialize(quantiles), *_FILTER_BOX_KEYS)
        .groupBy(*_FILTER_BOX_KEYS)
        .agg(
            F.sum("claims").alias("claim_count"),
            F.min("claim_amount").alias("min_amount"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.max("claim_amount").alias("max_amount"),
            F.min(inlier_amount).alias("whisker_low"),
            F.max(inlier_amount).alias("whisker_high"),
        )
    )


def box_points(claims: DataFrame) -> DataFrame:
    """Return the claims beyond their box's whiskers. Requires a `flagged_amount` column."""
    quartiles = materialize(
        exact_quantiles(claims, _BOX_KEYS, "claim_amount", QUARTILES)
    )
    return _beyond_whiskers(claims, quartiles, _BOX_KEYS)


def filtered_box_points(
    scored: DataFrame, saved_filters: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the claims beyond the whiskers for each saved filter, using its stored `box_stats`."""
    candidates = candidate_outliers(scored, stats)
    return _beyond_whiskers(
        _plottable_claims(candidates, saved_filters), stats, _FILTER_BOX_KEYS
    )


def candidate_outliers(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the claims beyond their box's tightest whiskers across all filters.

    Only these need to be replicated per filter. Whiskers with no outliers are ignored; otherwise
    a filter with a single claim in a box would make the whole box a candidate.
    """
    low = col("whisker_low")
    high = col("whisker_high")
    amount = col("claim_amount")
    inner_low_col, inner_high_col = make_temp_column_names(
        scored, "inner_low", "inner_high"
    )
    tightest_whiskers = stats.groupBy(*_BOX_KEYS).agg(
        F.max(when(col("min_amount") < low, low)).alias(inner_low_col),
        F.min(when(col("max_amount") > high, high)).alias(inner_high_col),
    )
    return (
        matching(scored, tightest_whiskers, *_BOX_KEYS)
        .filter((amount < col(inner_low_col)) | (amount > col(inner_high_col)))
        .drop(inner_low_col, inner_high_col)
    )


def _plottable_claims(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    valid_claims = scored.filter(
        col("diagnosis_category").isNotNull() & is_finite("claim_amount")
    )
    return expand_by_saved_filter(valid_claims, saved_filters)


def _beyond_whiskers(
    claims: DataFrame, quartiles: DataFrame, box_keys: Sequence[str]
) -> DataFrame:
    side = when(col("claim_amount") > col("q3"), "high").otherwise("low")
    return (
        matching(claims, quartiles.select(*box_keys, *QUARTILES), *box_keys)
        .filter(is_outside_fences("claim_amount", **fences(WHISKER_IQR_MULTIPLIER)))
        .select("claim_id", *box_keys, "claim_amount", side.alias("side"))
    )
