"""Queries for dashboard panels, worklists and summaries."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.jobs.dashboard import dashboard_overview, refresh_dashboard
from claimsieve.jobs.reviewer_report import publish_reviewer_report, report_lines
from claimsieve.jobs.screening import refresh_snapshot
from claimsieve.jobs.worklist_export import export_worklists
from claimsieve.plans.dates import VALUATION_DATE
from claimsieve.plans.screening import amount_outliers, scored_claims
from claimsieve.reports import (
    boxplots,
    panels,
    reserving,
    selection,
    sketches,
    sponsors,
    worklist,
)
from claimsieve.rules.scoring import flag_claims
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import read_claims, read_table
from claimsieve.sources.workspace import new_shared_path

_SELECTED_COLUMNS = (
    "claim_id",
    "employer_id",
    "claim_amount",
    "provider_z_score",
    "is_flagged",
)


def employer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted employers that reports can be filtered by."""
    return panels.employer_options(read_claims(spark, data_dir))


def filtered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored claims that match each saved filter."""
    filtered = selection.expand_by_saved_filter(*_scored_and_filters(spark, data_dir))
    return filtered.select("filter_id", *_SELECTED_COLUMNS)


def filter_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored claims for each saved filter's employers, flagged or not."""
    filtered = selection.expand_by_employer_list(*_scored_and_filters(spark, data_dir))
    return filtered.select("filter_id", *_SELECTED_COLUMNS)


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged claims for all employers, with all columns."""
    return selection.select_claims(scored_claims(spark, data_dir), only_flagged=True)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and flagged claim counts and amounts for each saved filter."""
    return panels.portfolio_kpis(*_flagged_and_filters(spark, data_dir))


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each saved filter's KPIs as report text."""
    return panels.format_kpis(portfolio_kpis(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by total claim amount for each saved filter."""
    return panels.category_summary(*_flagged_and_filters(spark, data_dir))


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the highest billing z-scores for each saved filter."""
    return panels.top_providers(*_scored_and_filters(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per saved filter, category and amount flag."""
    return boxplots.box_stats(*_flagged_and_filters(spark, data_dir))


def amount_box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims beyond the whiskers of the unfiltered box plot."""
    return boxplots.box_points(amount_outliers(spark, data_dir))


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts for each combination of flag reasons."""
    return panels.reason_summary(_flagged(spark, data_dir))


def flagged_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged claims with their reasons, ranked by descending amount."""
    return worklist.flagged_worklist(_flagged(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every panel for every saved filter and return an overview of the output."""
    output = output or new_shared_path(spark, "dashboard")
    saved_filters = read_table(spark, data_dir, "saved_filters")
    commit = refresh_dashboard(read_claims(spark, data_dir), saved_filters, output)
    return dashboard_overview(commit)


def reviewer_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the scored claims, then publish per-filter worklists and validation results."""
    output = output or new_shared_path(spark, "reviewer-report")
    scored = refresh_snapshot(read_claims(spark, data_dir), f"{output}/snapshot").read(
        "scored"
    )
    saved_filters = read_table(spark, data_dir, "saved_filters")
    return report_lines(publish_reviewer_report(scored, saved_filters, output))


def employer_worklist_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each employer's flagged claims to CSV and return the manifest."""
    output = output or new_shared_path(spark, "worklists")
    employers = read_table(spark, data_dir, "employers")
    return export_worklists(_flagged(spark, data_dir), employers, output).read(
        "manifest"
    )


def employer_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, flags, patients and amounts by employer and month, with subtotals."""
    return sponsors.employer_monthly_rollup(_flagged(spark, data_dir))


def report_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claims development triangle by visit month and reporting delay."""
    return reserving.delay_triangle(read_claims(spark, data_dir), VALUATION_DATE)


def unreported_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) amount for each visit month."""
    return reserving.chain_ladder(report_delay_triangle(spark, data_dir))


def approx_category_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's fences from approximate quartiles, and the amounts outside them."""
    return sketches.approx_category_fences(read_claims(spark, data_dir))


def approx_provider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct patient count and its typical and high claim amounts."""
    return sketches.approx_provider_profiles(read_claims(spark, data_dir))


def approx_patients_by_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches and use them to estimate distinct patients per saved filter and quarter."""
    folder = CommitFolder(spark, output or new_shared_path(spark, "patient-summaries"))
    commit = folder.replace(
        {"summaries": sketches.patient_summaries(read_claims(spark, data_dir))}
    )
    saved_filters = read_table(spark, data_dir, "saved_filters")
    return sketches.approx_patients_by_filter(commit.read("summaries"), saved_filters)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_claims(read_claims(spark, data_dir))


def _flagged_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _flagged(spark, data_dir), read_table(spark, data_dir, "saved_filters")


def _scored_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scored_claims(spark, data_dir), read_table(spark, data_dir, "saved_filters")
