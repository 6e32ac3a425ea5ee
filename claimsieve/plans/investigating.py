"""Investigation queries for providers, amounts, patients and the provider-patient network."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.investigation import amounts, network, patients, providers
from claimsieve.rules.scoring import FittedRules, score_claims
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import read_claims, read_tables
from claimsieve.sources.workspace import run_concurrently, new_shared_path


def casemix_provider_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers against the expected cost of their case mix."""
    return providers.casemix_zscores(read_claims(spark, data_dir))


def peer_group_provider_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers against peers of the same kind using robust statistics."""
    return providers.peer_group_scores(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def provider_quarterly_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the provider rule per quarter to detect providers that have started overbilling."""
    return providers.quarterly_zscores(read_claims(spark, data_dir))


def peel_provider_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the provider rule iteratively, excluding providers that are already flagged."""
    return providers.remove_outliers_iteratively(read_claims(spark, data_dir))


def provider_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's flagged claims for investigators."""
    claims = read_claims(spark, data_dir)
    return providers.build_case_files(claims, FittedRules.fit(claims))


def rolling_category_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month's amounts against outlier fences fitted on the previous six months."""
    return amounts.rolling_fences(read_claims(spark, data_dir))


def trimmed_category_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each category's fences without its outliers until they converge."""
    return amounts.trimmed_fences(read_claims(spark, data_dir))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that bill the same visit again under a different claim ID."""
    return amounts.find_duplicate_billing(read_claims(spark, data_dir))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and cost of each patient's claim bursts."""
    return patients.burst_episodes(read_claims(spark, data_dir))


def doctor_shopping_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who saw four or more distinct providers within thirty days."""
    return patients.detect_doctor_shopping(read_claims(spark, data_dir))


def claim_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its patient's and provider's activity in the previous thirty days."""
    return patients.claim_velocity(read_claims(spark, data_dir))


def shared_burst_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs that repeatedly co-occur in the same patients' bursts."""
    return network.shared_burst_providers(read_claims(spark, data_dir))


def provider_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into suspected fraud rings by their shared burst patients."""
    return network.find_provider_rings(read_claims(spark, data_dir))


def provider_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider by propagating risk through shared patients."""
    return network.propagate_risk(read_claims(spark, data_dir))


def referral_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each provider's and patient's community, and rank communities by flagged amount."""
    claims = read_claims(spark, data_dir)
    (provider_communities, patient_communities), scored = run_concurrently(
        spark, lambda: network.find_communities(claims), lambda: score_claims(claims)
    )
    folder = CommitFolder(spark, output or new_shared_path(spark, "communities"))
    commit = folder.replace(
        {"providers": provider_communities, "patients": patient_communities}
    )
    return network.rank_communities(
        scored, commit.read("providers"), commit.read("patients")
    )
