"""Test iterative and history-based investigations against brute-force implementations."""

import itertools
import random

import numpy as np
import pytest

from claimsieve.investigation import network, patients, providers
from claimsieve.plans import investigating
from claimsieve.plans.definitions import load_sql_definition
from claimsieve.sources.commits import CommitFolder
from tests.support.books import make_claims_df, day, read_frame, to_frame, values
from tests.support.comparison import run_sql


def test_iterative_outlier_removal(spark, data_dir):
    means = (
        read_frame(data_dir, "claims")
        .groupby("provider_id")
        .claim_amount.mean()
        .dropna()
    )
    remaining, expected = means, {}
    for iteration in itertools.count(1):
        z_scores = (remaining - remaining.mean()) / remaining.std()
        for provider, z_score in z_scores.items():
            removed_round = iteration if z_score > 2.5 else None
            expected[provider] = pytest.approx(
                (means[provider], removed_round, z_score)
            )
        if not (z_scores > 2.5).any():
            break
        remaining = remaining[z_scores <= 2.5]
    actual = investigating.peel_provider_outliers(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_outlier_removal_detects_masked_outliers_until_variance_is_zero(spark):
    amounts = [1e9, 1e6, 1e3] + [10.0] * 12
    claims = make_claims_df(spark, provider_id="abcdefghijklmno", claim_amount=amounts)
    actual = values(
        providers.remove_outliers_iteratively(claims),
        "removed_round",
        "z_score",
        by="provider_id",
    )
    assert [removed_round for removed_round, _ in actual[:3]] == [1, 2, 3]
    assert actual[3:] == [(None, None)] * 12


def reference_trimmed_stats(claims):
    expected = {}
    for category, group in claims.dropna(subset="claim_amount").groupby(
        "diagnosis_category"
    ):
        inliers = group.claim_amount
        for trim_rounds in itertools.count():
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            fences = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            if inliers.between(*fences).all():
                break
            inliers = inliers[inliers.between(*fences)]
        expected[category] = pytest.approx(
            (trim_rounds, *fences, len(inliers), len(group) - len(inliers))
        )
    return expected


def test_trimmed_iqr_fences(spark, data_dir):
    actual = investigating.trimmed_category_fences(spark, data_dir).collect()
    expected = reference_trimmed_stats(read_frame(data_dir, "claims"))
    assert {row[0]: row[1:] for row in actual} == expected


def test_risk_propagation(spark, data_dir):
    claims = read_frame(data_dir, "claims")
    edges = claims[["patient_id", "provider_id"]].dropna().drop_duplicates()
    patient_counts = edges.groupby("provider_id").size()
    means = claims.groupby("provider_id").claim_amount.mean()
    seeds = ((means - means.mean()) / means.std() > 2.5)[patient_counts.index]
    risks = seeds.astype(float)
    for _ in range(10):
        patient_risks = (
            edges.provider_id.map(risks).groupby(edges.patient_id).transform("mean")
        )
        risks = 0.15 * seeds + 0.85 * patient_risks.groupby(edges.provider_id).mean()
    assert seeds.any()
    actual = investigating.provider_risk_propagation(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == {
        provider: (
            seeds[provider],
            patient_counts[provider],
            pytest.approx(risk, rel=1e-9),
        )
        for provider, risk in risks.items()
    }


def test_episodes_merge_only_when_dates_overlap(spark):
    histories = {
        "chained": [0, 10, 20, 30, 40, 50, 60],
        "apart": [0, 0, 0, 0, 31, 31, 31, 31, 200],
        "adjacent": [0, 0, 0, 30, 31, 61, 61, 61],
    }
    patient_ids, dates = zip(
        *[(name, day(d)) for name, history in histories.items() for d in history]
    )
    episodes = patients.burst_episodes(
        make_claims_df(spark, patient_id=patient_ids, visit_date=dates)
    )
    assert sorted(row[:4] for row in episodes.collect()) == [
        ("adjacent", day(0), day(30), 4),
        ("adjacent", day(31), day(61), 4),
        ("apart", day(0), day(0), 4),
        ("apart", day(31), day(31), 4),
        ("chained", day(0), day(60), 7),
    ]


def test_community_detection_separates_towns_sharing_a_hospital(spark):
    rng = random.Random(3)
    visits = [
        (
            f"{town}/{patient}",
            "hospital" if rng.random() < 0.15 else f"{town}/{rng.randrange(5)}",
        )
        for town in "abcdef"
        for patient in range(80)
        for _ in range(5)
    ]
    patient_ids, provider_ids = zip(*visits, (None, "a/0"), ("no provider", None))
    claims = make_claims_df(spark, patient_id=patient_ids, provider_id=provider_ids)
    provider_communities, patient_communities = map(
        to_frame, network.find_communities(claims)
    )
    clinics = provider_communities.query("provider_id != 'hospital'")
    communities_by_town = clinics.groupby(clinics.provider_id.str[0]).community_id
    assert (
        communities_by_town.nunique().eq(1).all()
        and clinics.community_id.nunique() == 6
    )
    assert sorted(patient_communities.patient_id) == sorted(
        {patient for patient, _ in visits}
    )
    expected_communities = patient_communities.patient_id.str[0].map(
        communities_by_town.first()
    )
    assert expected_communities.eq(patient_communities.community_id).mean() > 0.8


def test_communities_are_ranked_by_flagged_amount_share(spark, awkward_dir, tmp_path):
    ranked = to_frame(
        investigating.referral_communities(spark, awkward_dir, str(tmp_path))
    )
    members = to_frame(CommitFolder(spark, str(tmp_path)).latest().read("providers"))
    scored = run_sql(load_sql_definition("scored_claims"), awkward_dir).to_pandas()
    linked = scored.dropna(subset=["patient_id", "provider_id"])
    assert sorted(members.provider_id) == sorted(set(linked.provider_id))
    assert ranked.patient_count.sum() == linked.patient_id.nunique()

    positive_claims = scored.merge(members).query("claim_amount > 0")
    flagged = (
        (positive_claims.claim_amount * positive_claims.is_flagged)
        .groupby(positive_claims.community_id)
        .sum()
    )
    shares = flagged / positive_claims.groupby("community_id").claim_amount.sum()
    ranked = ranked.sort_values("position")
    assert list(ranked.position) == list(range(1, members.community_id.nunique() + 1))
    assert ranked.flagged_share.is_monotonic_decreasing
    expected = ranked.community_id.map(shares).fillna(0)
    assert list(ranked.flagged_share) == pytest.approx(list(expected))
