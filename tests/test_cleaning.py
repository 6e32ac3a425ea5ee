"""Tests for cleaning claims before screening. The misspellings are synthetic."""

import math

from claimsieve.cli import main
from claimsieve.jobs.cleaning import (
    build_category_mapping,
    clean_and_screen,
    cleaning_outcomes,
)
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import literal_table
from tests.support.books import claim, make_claims_df, values, write_tables
from tests.support.comparison import assert_same_table
from tests.support.session import LARGE_DATA_CONF, settings


def test_category_mapping_prefers_exact_match_then_first_in_sort_order(spark):
    names = ["Dental", "DENTAL", "Reflux care", "Straße"]
    expected = {
        "Dental": "Dental",
        "dental": "DENTAL",
        " Dén\ttal\n": "DENTAL",
        "De\u0301ntal\u20dd": "DENTAL",
        "Ｄｅｎｔａｌ": "DENTAL",
        "Reﬂux\u00a0 Care": "Reflux care",
    }
    claims = make_claims_df(
        spark, diagnosis_category=[*expected, "Strasse", "Den-tal", "", None]
    )
    tariff = literal_table(spark, [[name] for name in names], "diagnosis_category")
    with settings(spark, LARGE_DATA_CONF):
        assert dict(build_category_mapping(claims, tariff).collect()) == expected


def test_cleaning_reports_flag_changes_and_is_idempotent(spark, tmp_path):
    claims = [
        *[claim(1)] * 4,
        claim(2, diagnosis_category="dental ", claim_amount=9e6),
        claim(3, provider_id=None, diagnosis_category="Magic"),
        claim(4, diagnosis_category="", claim_amount=None),
        claim(5, diagnosis_category="DENTAL", claim_amount=math.nan, visit_date=None),
        claim(6, visit_date=None),
        *[claim(number, provider_id="") for number in (7, 8, 9)],
    ]
    tables = {"claims": claims, "category_costs": [{"diagnosis_category": "Dental"}]}
    data_dir = write_tables(tmp_path / "tables", tables)
    tariff_path = f"{data_dir}/category_costs.parquet"
    main(["clean", f"{data_dir}/claims.parquet", tariff_path, f"{tmp_path}/out"])
    first_run = CommitFolder(spark, f"{tmp_path}/out").latest()
    columns = ("diagnosis_category", "hold_reason", "flagged_before", "is_flagged")
    assert values(cleaning_outcomes(first_run), *columns) == [
        ("Dental", None, True, False),
        ("Dental", None, False, True),
        ("Magic", "missing_key", False, None),
        ("", "unknown_category", False, None),
        ("Dental", "missing_amount", False, None),
        ("Dental", "missing_visit", False, None),
        *[("Dental", None, False, False)] * 3,
    ]
    quarantined = values(first_run.read("quarantine"), "diagnosis_category")
    assert quarantined == ["Magic", "", "DENTAL", "Dental"]

    rerun = clean_and_screen(
        first_run.read("scored"), spark.read.parquet(tariff_path), f"{tmp_path}/again"
    )
    assert rerun.read("quarantine").isEmpty() and rerun.read("repairs").isEmpty()
    assert_same_table(
        *[run.read("scored").drop("flagged_before") for run in (rerun, first_run)]
    )
