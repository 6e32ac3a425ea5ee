"""Evaluate many threshold settings in a single scoring pass.

Rule statistics do not depend on the thresholds, so they are fitted once. A single pass then counts
claims grouped by the flags of all candidate settings, and every setting or combination is
evaluated on that small aggregate.
"""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from claimsieve.evaluation.accuracy import confusion_counts
from claimsieve.functions.measures import null_to_false, safe_divide, sum_counts
from claimsieve.operators.lookup import attach_all
from claimsieve.rules.amount import category_quartiles, fences, is_outside_fences
from claimsieve.rules.frequency import daily_claims, day_range_window
from claimsieve.rules.provider import exceeds_threshold, fit_provider_scores
from claimsieve.rules.settings import Thresholds
from claimsieve.schema import LABEL
from claimsieve.sources.tables import literal_table
from claimsieve.sources.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for each threshold."""

    z_thresholds: Sequence[float]
    iqr_multipliers: Sequence[float]
    min_claims: Sequence[int]
    window_days: Sequence[int]

    def combinations(self) -> list[Thresholds]:
        """Return every combination of the four thresholds."""
        values = (
            self.z_thresholds,
            self.iqr_multipliers,
            self.window_days,
            self.min_claims,
        )
        return list(itertools.starmap(Thresholds, itertools.product(*values)))


SWEEP_GRID = ThresholdGrid(
    (1.5, 2.0, 2.5, 3.0, 3.5), (1.0, 1.5, 2.0, 3.0), (3, 4, 5, 6), (7, 14, 30, 60)
)
SEARCH_GRID = ThresholdGrid((2.0, 2.5, 3.0), (1.5, 2.0, 3.0), (4, 5, 6), (15, 30))

# A (rule name, formatted setting) pair, such as ("frequency", "4/30").
Setting = tuple[str, str]


def threshold_sweep(claims: DataFrame, grid: ThresholdGrid = SWEEP_GRID) -> DataFrame:
    """Compute the flagged count and confusion counts for each rule and setting independently."""
    counts, flags = _count_by_flags(claims, grid)
    settings = [
        struct(
            lit(rule).alias("rule"),
            lit(setting).alias("setting"),
            flag.alias("is_flagged"),
        )
        for (rule, setting), flag in flags.items()
    ]
    return (
        counts.select(LABEL, "claims", inline(array(*settings)))
        .groupBy("rule", "setting")
        .agg(
            sum_counts("claims", "is_flagged").alias("flagged_count"),
            *confusion_counts(weight="claims"),
        )
    )


def grid_search(
    claims: DataFrame, holdout_from: date, grid: ThresholdGrid = SEARCH_GRID
) -> DataFrame:
    """Compute the tuning and holdout F1 scores for each combination of thresholds.

    Visits before `holdout_from` form the tuning set, and those on or after it the holdout set.
    `chosen` marks the best combination on the tuning set; ties go to the smallest thresholds.
    """
    is_holdout = (col("visit_date") >= holdout_from).alias("held_out")
    counts, flags = _count_by_flags(claims, grid, is_holdout)

    def build_prediction(candidate: Thresholds) -> Column:
        is_flagged = (
            flags["provider", str(candidate.z_threshold)]
            | flags["amount", str(candidate.iqr_multiplier)]
            | flags["frequency", f"{candidate.min_claims}/{candidate.window_days}"]
        )
        values = [lit(value).alias(name) for name, value in asdict(candidate).items()]
        return struct(*values, is_flagged.alias("is_flagged"))

    def f1(in_period: Column) -> Column:
        tp = sum_counts("claims", where=in_period & col("is_flagged") & col(LABEL))
        errors = sum_counts(
            "claims", where=in_period & (col("is_flagged") != col(LABEL))
        )
        return safe_divide(2 * tp, 2 * tp + errors)

    threshold_cols = ("z_threshold", "iqr_multiplier", "min_claims", "window_days")
    results = materialize(
        counts.select("*", inline(array(*map(build_prediction, grid.combinations()))))
        .groupBy(*threshold_cols)
        .agg(
            f1(~col("held_out")).alias("tune_f1"),
            f1(col("held_out")).alias("holdout_f1"),
        )
    )
    sort_key = struct(-col("tune_f1"), *threshold_cols)
    return results.withColumn(
        "chosen", sort_key == results.agg(F.min(sort_key)).scalar()
    )


def _count_by_flags(
    claims: DataFrame, grid: ThresholdGrid, *group_cols: Column
) -> tuple[DataFrame, dict[Setting, Column]]:
    """Count claims by label, `group_cols` and each setting's flag; also return the flag columns."""
    spark = claims.sparkSession
    provider_scores, quartiles, peak_counts = run_concurrently(
        spark,
        lambda: fit_provider_scores(claims),
        lambda: materialize(category_quartiles(claims)),
        lambda: materialize(_max_claims_per_window(claims, grid)),
    )
    enriched = attach_all(
        claims,
        (provider_scores, ["provider_id"]),
        (peak_counts, ["patient_id"]),
        (quartiles, ["diagnosis_category"]),
    )

    conditions = {
        ("provider", str(z)): exceeds_threshold("provider_z_score", z)
        for z in grid.z_thresholds
    }
    for multiplier in grid.iqr_multipliers:
        conditions["amount", str(multiplier)] = is_outside_fences(
            "claim_amount", **fences(multiplier)
        )
    for count, days in itertools.product(grid.min_claims, grid.window_days):
        conditions["frequency", f"{count}/{days}"] = null_to_false(
            col(f"peak_{days}") >= count
        )

    flag_names = {setting: f"flag_{i}" for i, setting in enumerate(conditions)}
    flags = [
        condition.alias(flag_names[setting])
        for setting, condition in conditions.items()
    ]
    counts = enriched.groupBy(LABEL, *group_cols, *flags).agg(
        F.count("*").alias("claims")
    )
    # Add a zero-count row so every setting appears in the result even when there are no claims.
    counts = counts.unionByName(
        literal_table(spark, [(0,)], "claims"), allowMissingColumns=True
    )
    return counts, {setting: col(name) for setting, name in flag_names.items()}


def _max_claims_per_window(claims: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Return the peak claim count per window length for each patient flagged by any setting."""
    rolling_counts = {
        f"peak_{days}": F.sum("claims").over(day_range_window("patient_id", 0, days))
        for days in grid.window_days
    }
    return (
        daily_claims(claims)
        .withColumns(rolling_counts)
        .filter(col(f"peak_{max(grid.window_days)}") >= min(grid.min_claims))
        .groupBy("patient_id")
        .agg(*[F.max(name).alias(name) for name in rolling_counts])
    )
