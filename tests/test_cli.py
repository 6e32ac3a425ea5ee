"""End-to-end CLI tests, from generating synthetic claims to building a dashboard."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimsieve.cli import main
from claimsieve.jobs.screening import read_snapshot
from claimsieve.sources.commits import CommitFolder
from claimsieve.streaming import (
    audit_matches,
    burst_alerts,
    current_claims,
    intake,
    scoring,
)
from claimsieve.streaming.file_load import read_loaded_claims
from tests.support.books import arrow_table, audit, change, claim


def run(*args):
    main([str(arg) for arg in args])


def test_generate_then_screen_load_and_report(spark, tmp_path, capsys):
    run("generate", tmp_path / "set")
    [claims_dir] = tmp_path.glob("set/*/claims")
    claims = pd.concat(map(pd.read_csv, claims_dir.glob("*.csv")))
    assert 12_090 <= len(claims) <= 12_150
    assert claims.is_injected_fraud.mean() == pytest.approx(0.103, abs=0.01)
    dimensions = claims[["employer_id", "provider_id", "diagnosis_category"]]
    assert dimensions.nunique().tolist() == [15, 40, 10]
    assert str(len(claims)) in capsys.readouterr().out

    run("screen", tmp_path / "set", tmp_path / "screened", "--min-claims", 1)
    assert read_snapshot(spark, tmp_path / "screened").where(
        "is_flagged"
    ).count() == len(claims)
    run("stream-files", claims_dir, tmp_path / "loaded")
    assert read_loaded_claims(spark, tmp_path / "loaded").count() == len(claims)

    run(
        "dashboard", "--csv", claims_dir, tmp_path / "dashboard", "--employer", "EMP002"
    )
    dashboard = CommitFolder(spark, tmp_path / "dashboard").latest()
    assert (
        dashboard.read("kpis").first().claim_count
        == claims.employer_id.eq("EMP002").sum()
    )
    validation = dashboard.read("validation").first()
    assert validation.precision > 0.75 and validation.recall > 0.85
    run("--rows", 3, "show", tmp_path / "dashboard", "worklist")
    assert capsys.readouterr().out.count("EMP002") == 3

    run("report", tmp_path / "screened", tmp_path / "report", "--only-flagged")
    kpis = CommitFolder(spark, tmp_path / "report").latest().read("kpis")
    assert kpis.first().claim_count == len(claims)


def test_query_command_writes_result(spark, sample_dir, tmp_path):
    run("query", "csv_rejects", sample_dir, "--output", tmp_path)
    result = CommitFolder(spark, tmp_path).latest().read("result")
    quarantine = CommitFolder(spark, tmp_path / "stored").latest().read("rejects")
    assert result.count() == quarantine.count() > 0


@pytest.mark.parametrize(
    ("commands", "read", "rows"),
    [
        (["snapshot claims out"], read_snapshot, 4),
        (
            ["baseline claims fit", "stream-verdicts changes fit out"],
            scoring.read_verdicts,
            1,
        ),
        (["stream-adaptive changes claims out"], scoring.read_verdicts, 1),
        (
            ["stream-providers changes claims out"],
            current_claims.read_provider_scores,
            1,
        ),
        (["stream-fences changes claims out"], current_claims.read_category_fences, 1),
        (["stream-worklist changes claims out"], current_claims.read_worklist, 4),
        (["stream-intake changes out"], intake.read_intake_windows, 7),
        (["stream-bursts claims out"], burst_alerts.read_burst_alerts, 1),
        (["stream-audits claims audits out"], audit_matches.read_audit_matches, 1),
    ],
)
def test_commands_write_results(spark, tmp_path, commands, read, rows):
    feeds = {
        "claims": arrow_table(
            "claims", [claim(number, patient_id="a") for number in range(4)]
        ),
        "changes": arrow_table("claim_changes", [change(1, 0, "new", 9)]),
        "audits": arrow_table("claim_audits", [audit(1, 1, 5)]),
    }
    for name, table in feeds.items():
        (tmp_path / name).mkdir()
        pq.write_table(table, tmp_path / name / "first.parquet")
    for name, *paths in map(str.split, commands):
        run(name, *[tmp_path / path for path in paths])
    assert read(spark, str(tmp_path / "out")).count() == rows
