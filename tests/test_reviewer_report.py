"""Test the reviewer report using manually flagged claims."""

import math

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from claimsieve.cli import main
from claimsieve.jobs.reviewer_report import report_lines
from claimsieve.reports.panels import validation_lines
from claimsieve.schema import LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import literal_table
from tests.support.books import make_claims_df, values
from tests.support.session import LARGE_DATA_CONF, settings


def test_report_sorts_stored_snapshot_without_rescoring(spark, tmp_path):
    claims = make_claims_df(
        spark, claim_amount=[math.nan, 2.5, -5000.0, None, 1234000.0, 3.5, 9e9]
    )
    flags = {
        "is_flagged": col("claim_id") != "CLM000007",
        "flag_reasons": lit("by hand"),
    }
    CommitFolder(spark, f"{tmp_path}/in").replace(
        {"scored": claims.withColumns(flags).drop(LABEL)}
    )
    with settings(spark, LARGE_DATA_CONF):
        main(["review", f"{tmp_path}/in", f"{tmp_path}/out"])

    files = sorted(tmp_path.glob("out/*/worklist/*.parquet"))
    worklist = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [
        (row["position"], row["claim_id"][-1], row["amount_text"]) for row in worklist
    ] == [
        (1, "5", "Rp 1,234,000"),
        (2, "6", "Rp 4"),
        (3, "2", "Rp 2"),
        (4, "3", "Rp -5,000"),
        (5, "1", None),
        (6, "4", None),
    ]
    lines = report_lines(CommitFolder(spark, f"{tmp_path}/out").latest())
    validation = values(
        lines.filter("panel = 'validation'"), "value_text", by="position"
    )
    assert validation == ["0", "0", "0.0%", "0.0%"]


def test_counts_omit_thousands_separators_and_rates_round_half_to_even(spark):
    # Precision (28.75%) and recall (14.375%) are exact decimals, but in double precision
    # 100 * 0.2875 falls just below the rounding tie.
    counts = literal_table(spark, [(2300, 5700, 13700)], "tp", "fp", "fn")
    assert values(validation_lines(counts), "item", "value_text", by="position") == [
        ("True Positive", "2300"),
        ("False Positive", "5700"),
        ("Precision", "28.8%"),
        ("Recall", "14.4%"),
    ]
