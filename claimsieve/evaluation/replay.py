"""Point-in-time replay of screening, excluding claims reported after each as-of date.

Claims are not duplicated per date. Each rule is fitted for all dates at once into a lookup table
with one column per date, so a single pass over the claims computes the flags for every date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from claimsieve.functions.measures import finite_or_null, null_to_false, sum_counts
from claimsieve.operators.lookup import attach_all
from claimsieve.operators.quantiles import QUARTILES, exact_quantiles
from claimsieve.operators.standardize import moments, standard_score
from claimsieve.rules.amount import fences, is_outside_fences
from claimsieve.rules.frequency import daily_claims, day_range_window
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.sources.workspace import run_concurrently, materialize


def replay_screening(
    claims: DataFrame, dates: Sequence[date], thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Summarize screening for each `as_of` date, using only the claims reported by that date.

    `raised_count` and `cleared_count` count the claims reported by the previous date that have
    since become flagged or unflagged, respectively.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("at least one date is needed")
    steps = range(len(dates))
    first_step = sum((col("report_date") > day).cast("int") for day in dates)
    reported = claims.filter(col("report_date") <= dates[-1]).withColumn(
        "first_step", first_step
    )

    provider_flags, category_fences, patient_flags = run_concurrently(
        claims.sparkSession,
        lambda: materialize(_provider_flags(reported, steps, thresholds)),
        lambda: materialize(_category_fences(reported, steps, thresholds)),
        lambda: materialize(_patient_flags(reported, steps, thresholds)),
    )
    enriched = attach_all(
        reported,
        (provider_flags, ["provider_id"]),
        (patient_flags, ["patient_id"]),
        (category_fences, ["diagnosis_category"]),
    )
    flag_cols = [_is_flagged(step).alias(f"flagged_{step}") for step in steps]
    counts = enriched.groupBy("first_step", *flag_cols).agg(count("*").alias("claims"))

    provider_counts = provider_flags.agg(
        array(*[count_if(f"provider_{step}") for step in steps])
    )
    return (
        counts.agg(array(*map(_step_metrics, steps)).alias("figures"))
        .select(posexplode("figures").alias("step", "at"))
        .select(
            get(lit(dates), "step").alias("as_of"),
            "at.claim_count",
            "at.flagged_count",
            get(provider_counts.scalar(), "step").alias("flagged_providers"),
            "at.raised_count",
            "at.cleared_count",
        )
    )


def _is_known(step: int) -> Column:
    return col("first_step") <= step


def _is_flagged(step: int) -> Column:
    is_amount_outlier = is_outside_fences(
        "claim_amount", f"lower_bound_{step}", f"upper_bound_{step}"
    )
    return _is_known(step) & (
        null_to_false(f"provider_{step}")
        | is_amount_outlier
        | null_to_false(f"patient_{step}")
    )


def _step_metrics(step: int) -> Column:
    is_flagged = col(f"flagged_{step}")
    was_flagged = col(f"flagged_{max(step - 1, 0)}")
    return struct(
        sum_counts("claims", where=_is_known(step)).alias("claim_count"),
        sum_counts("claims", where=is_flagged).alias("flagged_count"),
        sum_counts(
            "claims", where=_is_known(step - 1) & ~was_flagged & is_flagged
        ).alias("raised_count"),
        sum_counts("claims", where=was_flagged & ~is_flagged).alias("cleared_count"),
    )


def _provider_flags(
    claims: DataFrame, steps: range, thresholds: Thresholds
) -> DataFrame:
    """Return the providers flagged at any step, with one flag column per step."""
    means = {
        f"provider_{step}": avg(when(_is_known(step), finite_or_null("claim_amount")))
        for step in steps
    }
    provider_means = (
        claims.dropna(subset=["provider_id"])
        .groupBy("provider_id")
        .agg(*[mean.alias(name) for name, mean in means.items()])
    )
    stats = provider_means.agg(
        struct(*[moments(name).alias(name) for name in means])
    ).scalar()
    flags = {
        name: null_to_false(
            standard_score(name, col(f"fitted.{name}")) > thresholds.z_threshold
        )
        for name in means
    }
    flagged = (
        provider_means.withColumn("fitted", stats).withColumns(flags).drop("fitted")
    )
    return flagged.filter(array_contains(array(*flags), True))


def _category_fences(
    claims: DataFrame, steps: range, thresholds: Thresholds
) -> DataFrame:
    """Compute each category's lower and upper IQR fences per step."""
    exploded = claims.withColumn(
        "step", explode(sequence("first_step", lit(steps[-1])))
    )
    quartiles = exact_quantiles(
        exploded, ["diagnosis_category", "step"], "claim_amount", QUARTILES
    )
    return quartiles.groupBy("diagnosis_category").agg(
        *[
            F.max(when(col("step") == step, fence)).alias(f"{name}_{step}")
            for name, fence in fences(thresholds.iqr_multiplier).items()
            for step in steps
        ]
    )


def _patient_flags(
    claims: DataFrame, steps: range, thresholds: Thresholds
) -> DataFrame:
    """Return the patients who have a claim burst by the last step, with a flag column per step."""
    names = [f"patient_{step}" for step in steps]
    forward_window = day_range_window("patient_id", 0, thresholds.window_days)
    return (
        daily_claims(
            claims, *[count_if(_is_known(step)).alias(names[step]) for step in steps]
        )
        .withColumns(
            {
                name: F.sum(name).over(forward_window) >= thresholds.min_claims
                for name in names
            }
        )
        .filter(names[-1])
        .groupBy("patient_id")
        .agg(*[bool_or(name).alias(name) for name in names])
    )
