"""Claims table maintenance: rejected records, exports, upserts and data quality."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.jobs import changes
from claimsieve.jobs.cleaning import clean_and_screen, cleaning_outcomes
from claimsieve.jobs.screening import quarantine_lines
from claimsieve.reports.quality import enrich_claims, quality_report
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.exports import export_claims, read_claims_csv
from claimsieve.sources.tables import read_claims, read_table, read_tables
from claimsieve.sources.workspace import new_shared_path, repartition_across_cores


def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that do not match the claims schema, each with a rejection reason."""
    lines = read_table(spark, data_dir, "claim_csv_lines")
    return quarantine_lines(lines, output or new_shared_path(spark, "quarantine")).read(
        "rejects"
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the claims to CSV and read them back."""
    output = output or new_shared_path(spark, "export")
    export_claims(repartition_across_cores(read_claims(spark, data_dir)), output)
    return read_claims_csv(spark, output)


def claims_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the claim store, merge the change feed in two batches and return the result."""
    store = ClaimStore(spark, output or new_shared_path(spark, "claim-store"))
    store.initialize(read_claims(spark, data_dir))
    changes.merge_changes(
        store, read_table(spark, data_dir, "claim_changes"), batches=2
    )
    return store.claims()


def rescore_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed, rescore all claims and return those whose flags changed."""
    output = output or new_shared_path(spark, "rescore")
    store = ClaimStore(spark, f"{output}/claims")
    store.initialize(read_claims(spark, data_dir))
    change_feed = read_table(spark, data_dir, "claim_changes")
    return changes.rescore_after_changes(
        store, change_feed, f"{output}/snapshot", since_version=0
    )


def claims_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims that fail each check against the value domains and dimension tables."""
    table_names = ("claims", "members", "providers", "employers", "category_costs")
    return quality_report(*read_tables(spark, data_dir, *table_names))


def clean_and_screen_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per claim: corrected category, hold reason, and flag before and after cleaning."""
    claims, category_costs = read_tables(spark, data_dir, "claims", "category_costs")
    return cleaning_outcomes(
        clean_and_screen(
            claims, category_costs, output or new_shared_path(spark, "clean")
        )
    )


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with member, provider and tariff details, and its tariff z-score."""
    tables = read_tables(
        spark, data_dir, "claims", "members", "providers", "category_costs"
    )
    return enrich_claims(*tables).select(
        "claim_id",
        "claim_amount",
        "member_employer_id",
        "member_age",
        "member_gender",
        "provider_name",
        "provider_kind",
        "mean_cost",
        "tariff_z",
    )
