"""Dashboard job: score the claims once, then write every panel for every saved filter."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsieve.evaluation.accuracy import precision_recall
from claimsieve.jobs.screening import refresh_snapshot
from claimsieve.reports import boxplots, panels
from claimsieve.reports.selection import prefilter_claims
from claimsieve.reports.worklist import filtered_worklists
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import LABEL
from claimsieve.sources.commits import Commit, CommitFolder
from claimsieve.sources.workspace import run_concurrently, scratch_scope, store

# (ranked panel, key column, overview column for the panel's top entry)
_TOP_ENTRY_PANELS = (
    ("category_summary", "diagnosis_category", "top_category"),
    ("top_providers", "provider_id", "top_provider"),
    ("worklist", "claim_id", "top_claim"),
)


def refresh_dashboard(
    claims: DataFrame,
    saved_filters: DataFrame,
    folder: str,
    thresholds: Thresholds = THRESHOLDS,
) -> Commit:
    """Score the claims, write the snapshot to `folder/snapshot`, and publish its dashboard."""
    snapshot = refresh_snapshot(claims, f"{folder}/snapshot", thresholds)
    return publish_dashboard(snapshot.read("scored"), saved_filters, folder)


def publish_dashboard(
    scored: DataFrame, saved_filters: DataFrame, folder: str
) -> Commit:
    """Publish all panels from a stored snapshot without refitting, replacing the previous panels.

    The tables are `employer_options`, `kpis`, `formatted_kpis`, `category_summary`,
    `top_providers`, `box_stats`, `box_points` and `worklist`. Labelled claims also produce
    `validation` and `formatted_validation`, which cover all claims regardless of filter.
    """
    spark = scored.sparkSession
    with scratch_scope(spark):
        write = functools.partial(_write_panels, scored, saved_filters)
        return CommitFolder(spark, folder).replace(write)


def dashboard_overview(dashboard: Commit) -> DataFrame:
    """Return the KPIs and top entries for each saved filter, reading only the stored panels."""
    table_names = list(
        dashboard.parts
        & {"kpis", "validation", *[panel for panel, _, _ in _TOP_ENTRY_PANELS]}
    )
    readers = [functools.partial(dashboard.read, name) for name in table_names]
    tables = dict(zip(table_names, run_concurrently(dashboard.spark, *readers)))
    overview = tables["kpis"].select(
        "filter_id", "claim_count", "flagged_count", "total_amount"
    )
    for panel, key_col, output_col in _TOP_ENTRY_PANELS:
        top_rows = tables[panel].filter(col("position") == 1)
        top_entries = top_rows.select("filter_id", col(key_col).alias(output_col))
        overview = overview.join(top_entries, "filter_id", "left")
    if (validation := tables.get("validation")) is None:
        return overview
    return overview.withColumns(
        {
            metric: validation.select(metric).scalar()
            for metric in ("precision", "recall")
        }
    )


def _write_panels(scored: DataFrame, filters: DataFrame, path: str) -> None:
    filtered = prefilter_claims(scored, filters)

    def write_kpis() -> None:
        kpis = store(panels.portfolio_kpis(filtered, filters), f"{path}/kpis")
        store(panels.format_kpis(kpis), f"{path}/formatted_kpis")

    def write_box_plot() -> None:
        stats = store(boxplots.box_stats(filtered, filters), f"{path}/box_stats")
        store(
            boxplots.filtered_box_points(filtered, filters, stats), f"{path}/box_points"
        )

    def write_validation() -> None:
        metrics = store(precision_recall(scored), f"{path}/validation")
        store(panels.format_validation(metrics), f"{path}/formatted_validation")

    writers = [
        write_box_plot,
        write_kpis,
        lambda: store(panels.employer_options(scored), f"{path}/employer_options"),
        lambda: store(
            panels.category_summary(filtered, filters), f"{path}/category_summary"
        ),
        lambda: store(panels.top_providers(filtered, filters), f"{path}/top_providers"),
        lambda: store(filtered_worklists(filtered, filters), f"{path}/worklist"),
    ]
    if LABEL in scored.columns:
        writers.append(write_validation)
    run_concurrently(scored.sparkSession, *writers)
