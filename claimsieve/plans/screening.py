"""Queries that apply the provider, amount and frequency rules, individually and combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsieve.jobs.screening import (
    read_snapshot,
    refresh_snapshot,
    screen_against_history,
)
from claimsieve.plans.dates import HOLDOUT_START
from claimsieve.reports.sponsors import employer_summary
from claimsieve.rules import amount, frequency, provider
from claimsieve.rules.scoring import score_claims
from claimsieve.rules.settings import RULE_FLAGS, Columns, Thresholds
from claimsieve.sources.tables import read_claims, read_table
from claimsieve.sources.workspace import new_shared_path


def provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of claim amounts for each provider."""
    return provider.provider_stats(read_claims(spark, data_dir))


def provider_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each provider's mean amount across all providers."""
    return provider.score_providers(provider_stats(spark, data_dir))


def provider_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with its provider rule flag."""
    return provider.flag_provider_outliers(read_claims(spark, data_dir))


def category_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's exact quartiles and outlier fences."""
    return amount.category_fences(read_claims(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with its amount rule flag."""
    return amount.flag_amount_outliers(read_claims(spark, data_dir))


def burst_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with at least four claims in any thirty-day window."""
    return frequency.burst_patients(read_claims(spark, data_dir))


def frequency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with its frequency rule flag."""
    return frequency.flag_frequency_outliers(read_claims(spark, data_dir))


def scored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with all three rule flags and the flag reasons."""
    return score_claims(read_claims(spark, data_dir))


def scored_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the scored claims, then aggregate by employer from the snapshot alone."""
    output = output or new_shared_path(spark, "snapshot")
    refresh_snapshot(read_claims(spark, data_dir), output)
    return employer_summary(read_snapshot(spark, output))


def out_of_time_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen the holdout visits against a saved baseline fitted on earlier visits."""
    output = output or new_shared_path(spark, "baseline")
    scored = screen_against_history(read_claims(spark, data_dir), HOLDOUT_START, output)
    baseline_cols = ("provider_z_score", "lower_bound", "upper_bound")
    return scored.select("claim_id", *baseline_cols, *RULE_FLAGS.values(), "is_flagged")


def screen_timestamped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to an event log, where a burst is 12 events by one user in under 48 hours."""
    columns = Columns(
        provider="user_id",
        patient="user_id",
        category="event_type",
        amount="value",
        visit="ts",
    )
    thresholds = Thresholds(window_days=1, min_claims=12)
    return score_claims(
        read_table(spark, data_dir, "events"), thresholds, columns=columns
    ).select(
        "event_id",
        "user_id",
        col("provider_z_score").alias("user_z_score"),
        col("flagged_provider").alias("flagged_user"),
        col("flagged_amount").alias("flagged_value"),
        "flagged_frequency",
        "is_flagged",
    )
