"""Test batch job outputs and rerun behaviour."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error

from claimsieve import Thresholds, score_claims
from claimsieve.jobs.dashboard import (
    dashboard_overview,
    publish_dashboard,
    refresh_dashboard,
)
from claimsieve.jobs.screening import read_snapshot, refresh_snapshot
from claimsieve.jobs.worklist_export import export_worklists
from claimsieve.plans import upkeep
from claimsieve.plans.definitions import load_sql_definition
from claimsieve.reports.selection import (
    expand_by_saved_filter,
    select_claims,
    single_filter,
)
from claimsieve.reports.worklist import WORKLIST_COLUMNS
from claimsieve.schema import LABEL
from claimsieve.sources.tables import literal_table, read_tables
from tests.support.books import make_claims_df, to_frame, values
from tests.support.comparison import assert_same_table, run_sql
from tests.support.session import LARGE_DATA_CONF, settings


def test_refresh_replaces_snapshot_atomically(spark, tmp_path):
    claims = make_claims_df(spark, claim_amount=[10, 20, 30, 40, 71])
    snapshot_dir = str(tmp_path)
    refresh_snapshot(claims, snapshot_dir)
    failing_df = claims.repartition(2).withColumn(
        "age", raise_error(lit("stopped")).cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        refresh_snapshot(failing_df, snapshot_dir)
    assert values(read_snapshot(spark, snapshot_dir), "is_flagged") == [False] * 4 + [
        True
    ]

    refresh_snapshot(claims, snapshot_dir, Thresholds(iqr_multiplier=3))
    assert values(read_snapshot(spark, snapshot_dir), "is_flagged") == [False] * 5


def test_dashboard_writes_all_panels(spark, awkward_dir, tmp_path):
    claims, saved_filters = read_tables(spark, awkward_dir, "claims", "saved_filters")
    commit = refresh_dashboard(claims, saved_filters, str(tmp_path))
    definitions = {
        "employer_options": "employer_options",
        "kpis": "portfolio_kpis",
        "formatted_kpis": "formatted_kpis",
        "category_summary": "category_summary",
        "top_providers": "top_providers",
        "box_stats": "amount_box_stats",
        "box_points": "filtered_box_points",
        "worklist": "filtered_worklists",
        "validation": "precision_recall",
    }
    assert commit.parts == {*definitions, "formatted_validation"}
    for panel, name in definitions.items():
        assert_same_table(
            commit.read(panel), run_sql(load_sql_definition(name), awkward_dir)
        )


def test_dashboard_formats_snapshot_without_rescoring(spark, tmp_path):
    amounts = [1e6, 1.1e6, 1.2e6, 1_234_000.5, 9e6]
    labels = [True, True, False, False, True]
    claims = make_claims_df(spark, claim_amount=amounts, **{LABEL: labels})
    refresh_snapshot(claims, f"{tmp_path}/snapshot", Thresholds(min_claims=1))
    scored = read_snapshot(spark, f"{tmp_path}/snapshot")
    commit = publish_dashboard(scored, single_filter(spark), f"{tmp_path}/panels")
    formatted_amounts = values(commit.read("worklist"), "amount_text", by="position")
    assert len(formatted_amounts) == 5 and formatted_amounts[:2] == [
        "Rp 9,000,000",
        "Rp 1,234,000",
    ]
    assert commit.read("formatted_validation").collect() == [("60.0%", "100.0%")]


def test_dashboard_omits_validation_for_unlabelled_claims(spark, tmp_path):
    claims = make_claims_df(spark, claim_amount=[10, 20, 30, 40, 71]).drop(LABEL)
    commit = refresh_dashboard(
        claims, single_filter(spark, only_flagged=True), str(tmp_path)
    )
    assert dashboard_overview(commit).collect() == [
        (1, 1, 1, 71.0, "Dental", None, "CLM000005")
    ]


@pytest.mark.parametrize(
    ("employers", "only_flagged", "kept"),
    [
        ([], False, "abc"),
        ([], True, "ac"),
        (["e1", "e1"], False, "ab"),
        (["e1"], True, "a"),
    ],
)
def test_ad_hoc_filter_matches_saved_filter(spark, employers, only_flagged, kept):
    rows = [("a", "e1", True), ("b", "e1", False), ("c", None, True)]
    scored = literal_table(spark, rows, "claim_id", "employer_id", "is_flagged")
    saved_selection = expand_by_saved_filter(
        scored, single_filter(spark, employers, only_flagged)
    )
    assert values(select_claims(scored, employers, only_flagged), "claim_id") == list(
        kept
    )
    assert values(saved_selection, "claim_id") == list(kept)


def test_worklist_export_is_sorted_and_rerun_removes_stale_partitions(
    spark, sample_dir, tmp_path
):
    claims, employers = read_tables(spark, sample_dir, "claims", "employers")
    scored = score_claims(claims)
    with settings(spark, LARGE_DATA_CONF):
        manifest = to_frame(
            export_worklists(scored, employers, str(tmp_path)).read("manifest")
        )
    files = {path: pd.read_csv(path) for path in tmp_path.glob("*/worklists/*/*.csv")}
    assert sum(map(len, files.values())) == manifest.claim_count.sum()
    for path, worklist in files.items():
        assert tuple(worklist.columns) == WORKLIST_COLUMNS
        assert worklist.claim_amount.fillna(-math.inf).is_monotonic_decreasing
        assert path.parent.name in (
            "folder=unassigned",
            *("folder=" + worklist.employer_id.dropna()),
        )

    rerun_commit = export_worklists(
        select_claims(scored, ["EMP001"]), employers, str(tmp_path)
    )
    assert [path.name for path in tmp_path.rglob("folder=*")] == ["folder=EMP001"]
    assert values(rerun_commit.read("manifest"), "folder", by="folder") == ["EMP001"]


@pytest.mark.parametrize("job", [upkeep.claims_upsert, upkeep.rescore_after_changes])
def test_applying_change_feed_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert first_result.num_rows
    assert_same_table(job(spark, awkward_dir, str(tmp_path)), first_result)
