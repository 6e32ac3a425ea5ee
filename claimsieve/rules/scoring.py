"""Claim scoring with all three rules, including the reasons for each flag.

Scoring has two phases. Fitting reads two columns per rule and materializes three lookup tables.
Applying joins the claims to those tables. Claims are not shuffled when the tables are small, and
are shuffled at most once regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest

from claimsieve.functions.text import join_labels
from claimsieve.rules.amount import amount_rule, fit_fences
from claimsieve.rules.frequency import fit_burst_patients, frequency_rule
from claimsieve.rules.provider import fit_provider_scores, provider_rule
from claimsieve.rules.rule import Rule, apply_rules
from claimsieve.rules.settings import (
    COLUMNS,
    REASON_LABELS,
    RULE_FLAGS,
    THRESHOLDS,
    Columns,
    Thresholds,
)
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.workspace import run_concurrently


@dataclass(frozen=True)
class Baseline:
    """Baseline billing statistics: z-scores per provider and fences per category."""

    provider_scores: DataFrame
    fences: DataFrame
    columns: Columns = COLUMNS

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
        *,
        columns: Columns = COLUMNS,
    ) -> Baseline:
        """Fit the provider and amount rules on `claims`."""
        provider_scores, fences = run_concurrently(
            claims.sparkSession,
            lambda: fit_provider_scores(claims, columns=columns),
            lambda: fit_fences(claims, iqr_multiplier, columns=columns),
        )
        return cls(provider_scores, fences, columns)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, *, columns: Columns = COLUMNS
    ) -> Baseline:
        """Load the most recently saved baseline from `folder`."""
        latest_commit = CommitFolder(spark, folder).latest()
        return cls(
            latest_commit.read("provider_scores"), latest_commit.read("fences"), columns
        )

    def save(self, folder: str) -> None:
        """Save both tables, atomically replacing any previous baseline."""
        store = CommitFolder(self.fences.sparkSession, folder)
        store.replace({"provider_scores": self.provider_scores, "fences": self.fences})

    def rules(self, z_threshold: float) -> list[Rule]:
        """Return the provider and amount rules."""
        return [
            provider_rule(self.provider_scores, z_threshold, self.columns),
            amount_rule(self.fences, self.columns),
        ]

    def apply(
        self, claims: DataFrame, z_threshold: float = THRESHOLDS.z_threshold
    ) -> DataFrame:
        """Append both rules' columns to a batch or streaming DataFrame of claims."""
        return apply_rules(claims, *self.rules(z_threshold))


@dataclass(frozen=True)
class FittedRules:
    """The three fitted rules, which can also be applied to claims not seen during fitting."""

    baseline: Baseline
    burst_patients: DataFrame
    z_threshold: float = THRESHOLDS.z_threshold

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        thresholds: Thresholds = THRESHOLDS,
        *,
        columns: Columns = COLUMNS,
    ) -> FittedRules:
        """Fit the rules concurrently, since they are independent of each other."""
        baseline, patients = run_concurrently(
            claims.sparkSession,
            lambda: Baseline.fit(claims, thresholds.iqr_multiplier, columns=columns),
            lambda: fit_burst_patients(claims, thresholds, columns=columns),
        )
        return cls(baseline, patients, thresholds.z_threshold)

    def apply(
        self, claims: DataFrame, labels: Mapping[str, str] = REASON_LABELS
    ) -> DataFrame:
        """Append each rule's columns, then `flag_reasons` and `is_flagged`."""
        scored = apply_rules(
            claims.drop("flag_reasons", "is_flagged"),
            *self.baseline.rules(self.z_threshold),
            frequency_rule(self.burst_patients, self.baseline.columns),
        )
        return scored.withColumns(
            {
                "flag_reasons": flag_reasons(labels),
                "is_flagged": greatest(*RULE_FLAGS.values()),
            }
        )


def score_claims(
    claims: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    *,
    columns: Columns = COLUMNS,
    labels: Mapping[str, str] = REASON_LABELS,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Score every claim with all three rules.

    Preserves all input rows and columns, and appends eight columns: `provider_z_score`,
    `flagged_provider`, `upper_bound`, `lower_bound`, `flagged_amount`, `flagged_frequency`,
    `flag_reasons` and `is_flagged`. Flags are never null. Rescoring overwrites these columns.

    The rules are fitted eagerly and scan `claims` several times, so materialize the input if it is
    expensive to compute. If `judged` is given (for example, the deduplicated claims), its rows are
    scored instead, using the rules fitted on `claims`.
    """
    rules = FittedRules.fit(claims, thresholds, columns=columns)
    return rules.apply(claims if judged is None else judged, labels)


def flag_claims(
    claims: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    *,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Score like `score_claims`, omitting `provider_z_score`, for reports that need only flags.

    Only flagged providers are joined, and they can be broadcast even when the full table cannot.
    The rules are fitted on `claims` and applied to `judged` if given, otherwise to `claims`.
    """
    flagged_providers, fences, patients = run_concurrently(
        claims.sparkSession,
        lambda: fit_provider_scores(claims, above=thresholds.z_threshold),
        lambda: fit_fences(claims, thresholds.iqr_multiplier),
        lambda: fit_burst_patients(claims, thresholds),
    )
    rules = FittedRules(
        Baseline(flagged_providers, fences), patients, thresholds.z_threshold
    )
    return rules.apply(claims if judged is None else judged).drop("provider_z_score")


def flag_reasons(labels: Mapping[str, str] = REASON_LABELS) -> Column:
    """Return the labels of the rules that fired on a scored row, joined by `; `, or `-` if none."""
    return join_labels(
        [(labels[rule], flag) for rule, flag in RULE_FLAGS.items()], "; "
    )


def fired_rules() -> Column:
    """Return the names of the rules that fired on a scored row, e.g. `provider,amount`, or `-`."""
    return join_labels(RULE_FLAGS.items(), ",")
