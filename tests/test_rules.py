"""Tests for the boundary conditions of the three rules and for end-to-end scoring."""

import itertools
import math
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, collect_list, when

from claimsieve import (
    Baseline,
    Columns,
    Thresholds,
    flag_amount_outliers,
    flag_frequency_outliers,
    flag_provider_outliers,
    score_claims,
)
from claimsieve.rules.scoring import fired_rules, flag_reasons
from claimsieve.rules.settings import REASON_LABELS, RULE_FLAGS
from claimsieve.schema import LABEL
from claimsieve.sources.tables import literal_table, read_claims
from tests.support.books import make_claims_df, day, values
from tests.support.comparison import assert_same_table
from tests.support.session import LARGE_DATA_CONF, settings

SCORE_COLUMNS = [
    "provider_z_score",
    "flagged_provider",
    "upper_bound",
    "lower_bound",
    "flagged_amount",
    "flagged_frequency",
    "flag_reasons",
    "is_flagged",
]


@pytest.mark.parametrize(
    ("means", "threshold", "score", "flagged"),
    [
        pytest.param([100] * 8 + [1000], 2.5, 8 / 3, True, id="far above"),
        pytest.param(
            [100] * 7 + [1000], 2.5, 7 / math.sqrt(8), False, id="sample deviation"
        ),
        pytest.param([1000] * 8 + [100], 2.5, -8 / 3, False, id="cheap"),
        pytest.param([1, 2, 3], 1.0, 1.0, False, id="on the threshold"),
        pytest.param([100], 2.5, None, False, id="alone"),
        pytest.param([100] * 9, 2.5, None, False, id="no spread"),
        pytest.param([1, 2, math.nan], 2.5, None, False, id="no amount"),
    ],
)
def test_provider_z_score_and_flag(spark, means, threshold, score, flagged):
    claims = make_claims_df(
        spark, provider_id=map(str, range(len(means))), claim_amount=means
    )
    scored = flag_provider_outliers(claims, threshold)
    last_row = values(scored, "provider_z_score", "flagged_provider")[-1]
    assert last_row == (pytest.approx(score), flagged)


def test_z_score_weights_providers_equally_and_excludes_null_provider(spark):
    claims = make_claims_df(
        spark,
        provider_id=[*"a" * 50, *"bcdefgh", "high", "high", None],
        claim_amount=[100] * 57 + [1000, None, 9000],
    )
    scores = values(
        flag_provider_outliers(claims), "provider_z_score", "flagged_provider"
    )
    assert scores[-3:] == [(pytest.approx(8 / 3), True)] * 2 + [(None, False)]


def test_floating_point_error_is_not_treated_as_variance(spark):
    claims = make_claims_df(spark, provider_id="abcdefghijzzz", claim_amount=[0.1] * 13)
    assert set(values(flag_provider_outliers(claims), "provider_z_score")) == {None}


def test_iqr_bounds_and_amount_flags(spark):
    cases = {
        "interpolated": ([1, 2, 3, 4], (-0.5, 5.5, [])),
        "on the fence": ([10, 20, 30, 40, 70], (-10, 70, [])),
        "above": ([10, 20, 30, 40, 71], (-10, 70, [71])),
        "below": ([1, 100, 101, 102, 103], (97, 105, [1])),
        "flat fee": ([5, 5, 5, 5, 6], (5, 5, [6])),
        "single": ([7], (7, 7, [])),
        "missing amounts": ([1, 2, 3, 4, None, math.nan], (-0.5, 5.5, [])),
        "no amounts": ([None, math.nan], (None, None, [])),
        None: ([1, 1, 1, 1, 99], (None, None, [])),
    }
    rows = [
        (name, amount) for name, (amounts, _) in cases.items() for amount in amounts
    ]
    categories, amounts = zip(*rows)
    scored = flag_amount_outliers(
        make_claims_df(spark, diagnosis_category=categories, claim_amount=amounts)
    )
    outliers = collect_list(when(col("flagged_amount"), col("claim_amount")))
    actual = scored.groupBy("diagnosis_category", "lower_bound", "upper_bound").agg(
        outliers
    )
    assert {row[0]: row[1:] for row in actual.collect()} == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_larger_iqr_multiplier_clears_amount_flag(spark):
    claims = make_claims_df(spark, claim_amount=[10, 20, 30, 40, 71])
    assert not any(
        values(flag_amount_outliers(claims, iqr_multiplier=3), "flagged_amount")
    )


@pytest.mark.parametrize("visit_type", ["date", "timestamp_ntz", "string"])
def test_frequency_flags(spark, visit_type):
    cases = {
        "on the bound": ([0, 10, 20, 30], True),
        "a day too long": ([0, 10, 20, 31], False),
        "same day": ([0, 0, 0, 0], True),
        "too few": ([0, 1, 2], False),
        "a claim outside the burst": ([0, 1, 2, 3, 400], True),
        "a later burst": ([0, 100, 101, 102, 103], True),
        "a slow chain": ([0, 25, 50, 75], False),
        "undated does not count": ([0, 1, 2, None], False),
        "undated shares the flag": ([0, 1, 2, 3, None], True),
        None: ([0, 0, 0, 0], False),
    }
    patients, dates = zip(
        *[(name, day(d)) for name, (offsets, _) in cases.items() for d in offsets]
    )
    claims = make_claims_df(spark, patient_id=patients, visit_date=dates)
    claims = claims.withColumn("visit_date", col("visit_date").cast(visit_type))
    flags = values(flag_frequency_outliers(claims), "flagged_frequency")
    assert flags == [cases[patient][1] for patient in patients]


def test_frequency_window_uses_whole_elapsed_days_for_timestamps(spark):
    start = datetime(2025, 1, 1, 12)
    cutoff = datetime(2025, 2, 1, 12)
    before_cutoff = datetime(2025, 2, 1, 11, 59, 59, 999_999)
    times = [start] * 3 + [before_cutoff] + [start] * 3 + [cutoff]
    visits = pa.table(
        {"claim_id": range(8), "patient_id": list("aaaabbbb"), "visit_date": times}
    )
    flagged = flag_frequency_outliers(spark.createDataFrame(visits))
    assert values(flagged, "flagged_frequency") == [True] * 4 + [False] * 4


def test_min_claims_of_one_flags_every_patient_with_visit_date(spark):
    flagged = flag_frequency_outliers(
        make_claims_df(spark, visit_date=[day(0), None]), min_claims=1
    )
    assert values(flagged, "flagged_frequency") == [True, False]


@pytest.mark.parametrize("name", ["iqr_multiplier", "window_days", "min_claims"])
def test_negative_thresholds_are_rejected(name):
    with pytest.raises(ValueError, match=name):
        Thresholds(**{name: -1})


def test_reasons_for_every_combination_of_flags(spark):
    combinations = list(itertools.product((False, True), repeat=3))
    flags = literal_table(spark, combinations, *RULE_FLAGS.values())
    assert flags.select(flag_reasons(), fired_rules()).collect() == [
        (
            "; ".join(itertools.compress(REASON_LABELS.values(), mask)) or "-",
            ",".join(itertools.compress(("provider", "amount", "frequency"), mask))
            or "-",
        )
        for mask in combinations
    ]


def test_scoring_works_without_label_and_preserves_extra_columns(spark, awkward_dir):
    claims = (
        read_claims(spark, awkward_dir)
        .drop(LABEL)
        .withColumn("ward.note", array("age"))
    )
    scored = score_claims(claims)
    assert scored.columns == claims.columns + SCORE_COLUMNS
    assert_same_table(
        scored.drop(*SCORE_COLUMNS, "ward.note"), claims.drop("ward.note")
    )


def test_rescoring_overwrites_existing_scores(spark, awkward_dir):
    claims = read_claims(spark, awkward_dir)
    strict_scores = score_claims(claims, Thresholds(0.5, 0.1, 90, 2))
    assert_same_table(score_claims(strict_scores), score_claims(claims))


def test_scores_do_not_depend_on_row_order_or_join_strategy(spark, awkward_dir):
    claims = read_claims(spark, awkward_dir)
    expected = score_claims(claims).toArrow()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(score_claims(claims.repartition(7, "age")), expected)


def test_scoring_supports_custom_column_names_types_and_labels(spark):
    rows = [
        (n, 1, 7, "x", Decimal(price), day(n))
        for n, price in enumerate([5, 5, 5, 5, 9])
    ]
    orders = literal_table(
        spark, rows, "claim_id", "shop", "buyer", "kind", "net price", "day"
    )
    scored = score_claims(
        orders,
        Thresholds(window_days=1, min_claims=2),
        columns=Columns("shop", "buyer", "kind", "net price", "day"),
        labels={"provider": "shop", "amount": "price", "frequency": "pace"},
    )
    assert values(scored, "flag_reasons") == ["pace"] * 4 + ["price; pace"]


def test_saved_baseline_scores_unseen_claims(spark, tmp_path):
    Baseline.fit(make_claims_df(spark, claim_amount=[10, 20, 30, 40, 50])).save(
        str(tmp_path)
    )
    categories = ["Dental", "Dental", "Unseen"]
    new_claims = make_claims_df(
        spark, claim_amount=[70, 71, 71], diagnosis_category=categories
    )
    scored = Baseline.load(spark, str(tmp_path)).apply(new_claims)
    assert values(scored, "flagged_amount") == [False, True, False]
