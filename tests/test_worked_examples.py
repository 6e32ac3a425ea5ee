"""Query tests on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from claimsieve.plans import investigating, reporting, validation
from claimsieve.schema import LABEL
from tests.support.books import claim, day, values, write_tables


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write nine claims from a single provider, so the provider rule never fires.

    The quartiles are 30 and 70 (IQR fences -30 and 130), so the amount rule flags only claim 9.
    Claims 1 to 4 share a patient and fall on days 0, 10, 20 and 30, triggering the frequency rule.
    Claims 4, 8 and 9 are labelled fraud, and claim 3 has a null label. Claims 8 and 9 are in 2026.
    """
    amounts = [10, 20, 30, 40, 50, 60, 70, 125, 500]
    labels = [False, False, None, True, False, False, False, True, True]
    claims = [
        claim(claim_number, claim_amount=amount, **{LABEL: label})
        for claim_number, (amount, label) in enumerate(zip(amounts, labels), 1)
    ]
    for index, burst_claim in enumerate(claims[:4]):
        burst_claim |= {"patient_id": "p", "visit_date": day(10 * index), "age": 17}
    claims[3] |= {"report_date": date(2025, 4, 1)}
    claims[7] |= {
        "visit_date": date(2026, 1, 1),
        "report_date": date(2026, 1, 2),
        "age": 71,
    }
    claims[8] |= {
        "visit_date": date(2026, 4, 1),
        "report_date": date(2026, 4, 2),
        "age": None,
    }
    filters = [
        {"filter_id": 1, "only_flagged": False},
        {"filter_id": 2, "only_flagged": True},
    ]
    tables = {"claims": claims, "saved_filters": filters}
    return write_tables(tmp_path_factory.mktemp("book"), tables)


def test_box_plots(spark, book):
    # The eight unflagged amounts have quartiles of 27.5 and 62.5, so the upper whisker limit is 115.
    assert sorted(reporting.amount_box_stats(spark, book).collect()) == [
        (1, "Dental", False, 8, 10, 27.5, 45, 62.5, 125, 10, 70),
        (1, "Dental", True, 1, *[500] * 7),
        (2, "Dental", False, 4, 10, 17.5, 25, 32.5, 40, 10, 40),
        (2, "Dental", True, 1, *[500] * 7),
    ]
    outliers = reporting.amount_box_points(spark, book)
    assert outliers.collect() == [("CLM000008", "Dental", False, 125, "high")]


def test_confusion_counts(spark, book):
    overall = (9, 2, 2, 1, 3, 5 / 9)
    assert set(validation.confusion_counts(spark, book).collect()) == {
        ("category", "Dental", *overall),
        ("employer", "EMP001", *overall),
        ("gender", "F", *overall),
        ("age", "0-17", 4, 1, 2, 0, 0, 1.0),
        ("age", "40-59", 3, 0, 0, 0, 3, 0.0),
        ("age", "other", 1, 0, 0, 1, 0, 0.0),
        ("age", None, 1, 1, 0, 0, 0, 1.0),
    }


def test_rule_contribution(spark, book):
    assert sorted(validation.rule_contribution(spark, book).collect()) == [
        ("amount", 1, 1, 0, 2, 1.0, 1 / 3, 1, 0),
        ("frequency", 4, 1, 2, 2, 1 / 3, 1 / 3, 1, 2),
        ("provider", 0, 0, 0, 3, 0.0, 0.0, 0, 0),
    ]


def test_review_budget_curve(spark, book):
    # The worklist contains amounts 500, 40, 30, 20 and 10; the first two are labelled fraud.
    curve = [
        (1, 1, 500, 1 / 3),
        *[(reviewed, 2, 540, 2 / 3) for reviewed in range(2, 6)],
    ]
    expected = [(percent, *curve[(percent - 1) // 20]) for percent in range(1, 101)]
    assert sorted(validation.review_budget_curve(spark, book).collect()) == expected


def test_threshold_sweep(spark, book):
    results = {
        row[:2]: row[2:] for row in validation.threshold_sweep(spark, book).collect()
    }
    assert len(results) == 25
    assert {
        setting: counts for setting, counts in results.items() if counts != (0, 0, 0, 3)
    } == {
        ("amount", "1.0"): (2, 2, 0, 1),
        **{
            ("amount", multiplier): (1, 1, 0, 2) for multiplier in ("1.5", "2.0", "3.0")
        },
        **{
            ("frequency", threshold): (4, 1, 2, 2)
            for threshold in ("3/30", "3/60", "4/30", "4/60")
        },
    }


def test_rule_grid_search(spark, book):
    # On the 2025 tuning set, only the threshold of 4 claims in 30 days detects the fraud, with two
    # false positives. On the 2026 holdout set, every setting detects one of two fraudulent claims.
    grid = validation.rule_grid_search(spark, book).collect()
    assert len(grid) == 54 and {row.holdout_f1 for row in grid} == {2 / 3}
    assert all(row.tune_f1 == (0.5 if row[2:4] == (4, 30) else 0) for row in grid)
    assert [row[:4] for row in grid if row.chosen] == [(2.0, 1.5, 4, 30)]


def test_quarter_end_replay(spark, book):
    # Claim 4 is reported in April, which retroactively flags claims 1 to 3. Claim 8 exceeds the
    # upper IQR fence of 115 until claim 9 raises it to 130.
    assert sorted(validation.quarter_end_replay(spark, book).collect()) == [
        (date(2025, 3, 31), 6, 0, 0, 0, 0),
        (date(2025, 6, 30), 7, 4, 0, 3, 0),
        (date(2025, 9, 30), 7, 4, 0, 0, 0),
        (date(2025, 12, 31), 7, 4, 0, 0, 0),
        (date(2026, 3, 31), 8, 5, 0, 0, 0),
        (date(2026, 6, 30), 9, 5, 0, 0, 1),
    ]


def test_unreported_claims_estimate(spark, tmp_path):
    specs = [
        (4, 4, 100),
        (4, 5, 50),
        (4, 6, 30),
        (5, 5, 200),
        (5, 6, 250),
        (6, 6, 10),
        (6, 7, 99),
    ]
    claims = [
        claim(
            n,
            visit_date=date(2026, visit_month, 9),
            report_date=date(2026, report_month, 9),
        )
        | {"claim_amount": amount}
        for n, (visit_month, report_month, amount) in enumerate(specs)
    ]
    # The development factors are (150 + 450) / (100 + 200) for month 2 and 180 / 150 for month 3.
    result = reporting.unreported_claims_estimate(
        spark, write_tables(tmp_path, {"claims": claims})
    )
    assert [row[1:] for row in sorted(result.collect())] == [
        pytest.approx(expected)
        for expected in [(180, 1, 180, 0), (450, 1.2, 540, 90), (10, 2.4, 24, 14)]
    ]


@pytest.fixture(scope="module")
def visits(tmp_path_factory):
    """Write claims where patient p visits four providers in 30 days and patient q does so in 31.

    Claims 1 and 2 are duplicate bills for the same visit.
    """
    specs = [
        "p a 0",
        "p b 5",
        "p b 5",
        "p c 20",
        "p d 30",
        "q a 0",
        "q b 1",
        "q c 2",
        "q d 31",
    ]
    claims = [
        claim(n, patient_id=patient, provider_id=provider, visit_date=day(int(offset)))
        | {"claim_amount": 10}
        for n, (patient, provider, offset) in enumerate(map(str.split, specs))
    ]
    claims[1] |= {"report_date": day(10)}
    return write_tables(
        tmp_path_factory.mktemp("visits"), {"claims": [*claims, claims[0]]}
    )


def test_doctor_shopping_patients(spark, visits):
    assert investigating.doctor_shopping_patients(spark, visits).collect() == [
        ("p", 4, day(0), 5)
    ]


def test_duplicate_billing(spark, visits):
    duplicates = investigating.duplicate_billing(spark, visits)
    assert duplicates.collect() == [("CLM000001", "CLM000002", "b", 10, 7)]


def test_claim_velocity(spark, visits):
    result = investigating.claim_velocity(spark, visits)
    assert values(
        result, "patient_amount", "days_since_previous", "provider_claims"
    ) == [
        (10, None, 2),
        (30, 5, 3),
        (30, 5, 3),
        (40, 15, 2),
        (50, 10, 1),
        (10, None, 2),
        (20, 1, 1),
        (30, 1, 1),
        (30, 29, 2),
    ]
