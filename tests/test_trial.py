"""Tests for publishing claims to a fixed path and the end-to-end screening trial."""

import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error

from claimsieve.cli import main
from claimsieve.jobs.screening import read_snapshot
from claimsieve.plans import generating
from claimsieve.plans.definitions import load_sql_definition
from claimsieve.schema import CLAIM_COLUMNS
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.publishing import publish_claims
from tests.support.books import make_claims_df, to_frame
from tests.support.comparison import assert_same_table, run_sql


def read_all_files(directory):
    """Read every entry as CSV, including hidden or unknown ones, as an external tool would."""
    return pd.concat(map(pd.read_csv, directory.iterdir()))


def test_trial_results_match_sql_definitions(spark, data_dir, tmp_path):
    scored = generating.generate_publish_and_screen(
        spark, data_dir, f"{tmp_path}/trial"
    )
    generated = generating.synth_labelled_claims(spark, data_dir)
    generated.write.parquet(f"{tmp_path}/claims.parquet")
    assert_same_table(
        scored, run_sql(load_sql_definition("scored_claims"), str(tmp_path))
    )
    published = read_all_files(tmp_path / "trial" / "claims")
    assert tuple(published.columns) == CLAIM_COLUMNS
    assert sorted(published.claim_id) == sorted(to_frame(scored).claim_id)
    metrics = (
        CommitFolder(spark, f"{tmp_path}/trial/validation").latest().read("validation")
    )
    assert_same_table(
        metrics, run_sql(load_sql_definition("precision_recall"), str(tmp_path))
    )


def test_trial_command_accepts_size_options_and_prints_metrics(spark, tmp_path, capsys):
    main(
        [
            "trial",
            f"{tmp_path}/csv",
            f"{tmp_path}/out",
            "--claims",
            "900",
            "--members",
            "200",
        ]
    )
    assert "precision" in capsys.readouterr().out
    claim_count = len(read_all_files(tmp_path / "csv"))
    assert (
        906 <= claim_count <= 910
        and read_snapshot(spark, f"{tmp_path}/out").count() == claim_count
    )


def test_republish_overwrites_export_only_on_success(spark, tmp_path):
    publish_claims(make_claims_df(spark, age=[1, 2, 3]).repartition(3), str(tmp_path))
    publish_claims(make_claims_df(spark, age=[4]), f"{tmp_path}/")
    failing_claims = make_claims_df(spark, age=[5]).repartition(2)
    with pytest.raises(Exception, match="stopped"):
        error_expr = raise_error(lit("stopped")).cast("int")
        publish_claims(failing_claims.withColumn("age", error_expr), str(tmp_path))
    assert read_all_files(tmp_path).age.tolist() == [4]


def test_publish_refuses_to_modify_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "earlier.csv"):
        with pytest.raises(FileExistsError, match="earlier.csv"):
            publish_claims(make_claims_df(spark, age=[1]), str(path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep me"]
