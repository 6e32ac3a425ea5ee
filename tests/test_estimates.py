"""Tests that sketches, bootstrap intervals and audit sampling stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from claimsieve.plans import reporting, validation
from claimsieve.plans.definitions import load_sql_definition
from claimsieve.reports import sketches
from claimsieve.reports.selection import single_filter
from claimsieve.schema import LABEL
from tests.support.books import day, read_frame, read_records, to_frame
from tests.support.comparison import run_sql


def assert_near_rank(estimate, amounts, probability, rank_error):
    ordered = np.sort(amounts.dropna())
    if not len(ordered):
        assert estimate is None
        return
    min_rank = max(math.floor((probability - rank_error) * len(ordered)), 1)
    max_rank = min(
        math.ceil((probability + rank_error) * len(ordered)) + 1, len(ordered)
    )
    assert ordered[min_rank - 1] <= estimate <= ordered[max_rank - 1]


def assert_fences_within_tolerance(fences, claims):
    groups = (
        claims.dropna(subset="claim_amount").groupby("diagnosis_category").claim_amount
    )
    assert len(fences) == groups.ngroups
    for row in fences:
        amounts = groups.get_group(row.diagnosis_category)
        assert_near_rank(row.q1, amounts, 0.25, 0.001)
        assert_near_rank(row.q3, amounts, 0.75, 0.001)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_bound, row.upper_bound) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        in_bounds = amounts.between(row.lower_bound, row.upper_bound)
        assert (row.amount_count, row.outlier_count) == (
            len(amounts),
            (~in_bounds).sum(),
        )


def assert_profiles_within_tolerance(profiles, claims):
    groups = claims.groupby("provider_id")
    assert len(profiles) == groups.ngroups
    for row in profiles:
        group = groups.get_group(row.provider_id)
        assert row.claim_count == len(group)
        assert row.approx_patients == pytest.approx(
            group.patient_id.nunique(), rel=0.1, abs=2
        )
        assert_near_rank(row.median_amount, group.claim_amount, 0.5, 0.01)
        assert_near_rank(row.p95_amount, group.claim_amount, 0.95, 0.01)


def test_approximate_fences(spark, data_dir):
    fences = reporting.approx_category_fences(spark, data_dir).collect()
    assert_fences_within_tolerance(fences, read_frame(data_dir, "claims"))


def test_approximate_provider_profiles(spark, data_dir):
    profiles = reporting.approx_provider_profiles(spark, data_dir).collect()
    assert_profiles_within_tolerance(profiles, read_frame(data_dir, "claims"))


def test_approximate_patients_by_filter(spark, data_dir):
    claims = read_frame(data_dir, "claims").dropna(subset=["patient_id", "visit_date"])
    claims["quarter"] = (
        pd.to_datetime(claims.visit_date).dt.to_period("Q").dt.start_time.dt.date
    )
    expected = {}
    for saved_filter in read_records(data_dir, "saved_filters"):
        mask = claims.employer_id.notna() & claims.employer_id.isin(
            saved_filter["employer_ids"] or []
        )
        selected = claims[mask] if saved_filter["employer_ids"] else claims
        for quarter, group in selected.groupby("quarter"):
            patient_count = pytest.approx(group.patient_id.nunique(), rel=0.05, abs=3)
            expected[saved_filter["filter_id"], quarter] = (len(group), patient_count)
    actual = reporting.approx_patients_by_filter(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_sketches_stay_within_error_bounds_when_group_exceeds_capacity(spark):
    claims = spark.range(300_000, numPartitions=30).select(
        lit("only").alias("diagnosis_category"),
        lit("only").alias("provider_id"),
        (col("id") % 7).cast("string").alias("employer_id"),
        (col("id") % 200_000).cast("string").alias("patient_id"),
        F.pow("id", 1.5).alias("claim_amount"),
        date_add(lit(day(0)), (col("id") % 90).cast("int")).alias("visit_date"),
    )
    assert_fences_within_tolerance(
        sketches.approx_category_fences(claims).collect(), to_frame(claims)
    )
    assert_profiles_within_tolerance(
        sketches.approx_provider_profiles(claims).collect(), to_frame(claims)
    )
    summaries = sketches.patient_summaries(claims)
    assert summaries.agg(F.max(length("patients"))).first()[0] < 17_000
    [quarter] = sketches.approx_patients_by_filter(
        summaries, single_filter(spark)
    ).collect()
    assert quarter.approx_patients == pytest.approx(200_000, rel=0.05)


def test_bootstrap_matches_direct_provider_resampling(spark, data_dir):
    scored = run_sql(load_sql_definition("scored_claims"), data_dir).to_pandas()
    fraud = scored[LABEL].eq(True)
    non_fraud = scored[LABEL].eq(False)
    outcomes = {
        "tp": scored.is_flagged & fraud,
        "precision": scored.is_flagged & (fraud | non_fraud),
    }
    outcomes["recall"] = fraud
    counts = pd.DataFrame(outcomes).groupby(scored.provider_id, dropna=False).sum()
    weights = np.random.default_rng(0).poisson(1, (20_000, len(counts)))

    intervals = validation.bootstrap_precision_recall(spark, data_dir).collect()
    assert [row.metric for row in intervals] == ["precision", "recall"]
    for metric, estimate, low, high in intervals:
        replicates = (weights @ counts.tp) / np.maximum(weights @ counts[metric], 1)
        assert estimate == pytest.approx(counts.tp.sum() / counts[metric].sum())
        assert np.quantile(replicates, 0.005) <= low <= np.quantile(replicates, 0.06)
        assert np.quantile(replicates, 0.94) <= high <= np.quantile(replicates, 0.995)


def test_audit_sample_applies_sampling_rate_per_stratum(spark, data_dir):
    strata = (
        run_sql(load_sql_definition("fired_rules"), data_dir)
        .to_pandas()
        .groupby("rules")
        .claim_id
    )
    sample = to_frame(validation.audit_sample(spark, data_dir))
    assert sample.claim_id.is_unique and set(sample.stratum) == set(strata.groups)
    for stratum, stratum_sample in sample.groupby("stratum"):
        population = set(strata.get_group(stratum))
        sample_size = math.ceil(len(population) / (100 if stratum == "-" else 20))
        assert sorted(stratum_sample.draw_no) == list(range(1, sample_size + 1))
        assert set(stratum_sample.claim_id) <= population
        assert set(stratum_sample.stratum_size) == {len(population)}
        assert set(stratum_sample.weight) == {len(population) / sample_size}
