"""Tests for the row counts, distributions and reproducibility of synthetic data."""

import math
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from claimsieve import score_claims
from claimsieve.plans import generating
from claimsieve.schema import CLAIM_COLUMNS, LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import read_tables
from claimsieve.synthetic import dimensions
from claimsieve.synthetic.claims import make_claims
from claimsieve.synthetic.planting import inject_spikes
from tests.support.awkward import make_edge_case_tables
from tests.support.books import make_claims_df, read_frame, to_frame, write_tables
from tests.support.comparison import assert_same_table
from tests.support.session import LARGE_DATA_CONF, settings

MEMBER_COLUMNS = ["patient_id", "employer_id", "age", "gender"]


def assert_mean(sample, expected):
    sample = np.asarray(sample, dtype=float)
    assert (
        abs(sample.mean() - expected)
        <= 5 * sample.std(ddof=1) / math.sqrt(len(sample)) + 1e-9
    )


def assert_uniform(sample, categories):
    expected = len(sample) / len(categories)
    counts = sample.value_counts().reindex(categories, fill_value=0)
    assert counts.sum() == len(sample)
    assert (counts - expected).abs().max() <= 5 * math.sqrt(expected) + 1


def assert_well_formed(claims, data_dir):
    members = read_frame(data_dir, "members")
    assert len(claims[MEMBER_COLUMNS].merge(members)) == len(claims)
    assert (claims.claim_amount >= 50_000).all() and (
        claims.claim_amount % 1_000 == 0
    ).all()
    assert claims.visit_date.between(date(2025, 1, 1), date(2026, 6, 30)).all()
    assert (claims.report_date >= claims.visit_date).all()


def days(deltas):
    return pd.to_timedelta(deltas).dt.days


def read_pool_provider_ids(data_dir):
    return read_frame(data_dir, "providers").query("test_pool").provider_id


def sort_by_claim_id(claims):
    return claims.sort_values("claim_id", ignore_index=True)[list(CLAIM_COLUMNS)]


def test_dimensions(spark, sample_dir):
    dims = to_frame(generating.synth_dimensions(spark, sample_dir)).set_index(
        "dimension"
    )
    assert sorted(dims.id["employer"]) == [f"EMP{n:03d}" for n in range(1, 61)]
    providers = dims.loc["provider"]
    assert dict(zip(providers.id, providers.suspicious)) == {
        f"PROV{n:03d}": n > 35 for n in range(1, 41)
    }
    costs = dims.loc["category", ["id", "mean_cost", "std_cost"]].values.tolist()
    assert sorted(costs) == sorted(
        read_frame(sample_dir, "category_costs").values.tolist()
    )
    assert dims.count()[["suspicious", "mean_cost"]].tolist() == [40, len(costs)]


def test_members(spark):
    members = to_frame(
        dimensions.make_members(100_001, dimensions.make_employers(spark, 15))
    )
    assert set(members.patient_id) == {f"PAT{n:05d}" for n in range(1, 100_002)}
    assert (members.age.min(), members.age.max()) == (0, 70)
    assert_mean(members.age, 34.502)
    assert_uniform(members.gender, ["M", "F"])
    assert_uniform(members.employer_id, [f"EMP{n:03d}" for n in range(1, 16)])


def test_legitimate_claims(spark, data_dir):
    claims = to_frame(generating.synth_claims(spark, data_dir))
    members = read_frame(data_dir, "members")
    costs = read_frame(data_dir, "category_costs")
    assert sorted(claims.claim_id) == [
        f"CLM{n:06d}" for n in range(1, 4 * len(members) + 1)
    ]
    assert not claims[LABEL].any()
    assert_well_formed(claims, data_dir)
    assert_uniform(claims.patient_id, members.patient_id)
    assert_uniform(claims.diagnosis_category, costs.diagnosis_category)
    in_pool = claims.provider_id.isin(read_pool_provider_ids(data_dir))
    assert_mean(in_pool, 0.08)
    non_pool_ids = read_frame(data_dir, "providers").query("not test_pool").provider_id
    assert_uniform(claims.provider_id[~in_pool], non_pool_ids)
    assert_mean(days(claims.report_date - claims.visit_date), 1 / math.expm1(1 / 10))
    for category, mean_cost, _ in costs.values:
        assert_mean(
            claims.claim_amount[claims.diagnosis_category == category], mean_cost
        )


@pytest.mark.parametrize("side", ["test_pool", "not test_pool"])
def test_empty_provider_group_falls_back_to_other_group(spark, awkward_dir, side):
    table_names = ("members", "providers", "category_costs")
    members, providers, costs = read_tables(spark, awkward_dir, *table_names)
    claims = to_frame(make_claims(500, members, providers.where(side), costs))
    assert_uniform(claims.provider_id, to_frame(providers.where(side)).provider_id)


@pytest.mark.parametrize(
    ("plant", "marker", "low", "high"),
    [
        (generating.inject_markup, "marked_up", 2.5, 4.5),
        (generating.inject_spikes, "spiked", 5, 8),
    ],
)
def test_inflated_claims(spark, data_dir, plant, marker, low, high):
    original = sort_by_claim_id(
        read_frame(data_dir, "claims").drop_duplicates("claim_id")
    )
    result = to_frame(plant(spark, data_dir)).sort_values("claim_id", ignore_index=True)
    is_inflated = result[marker]
    if marker == "spiked":
        assert is_inflated.sum() == round(Fraction(15, 1000) * len(original))
    else:
        assert is_inflated.equals(
            original.provider_id.isin(read_pool_provider_ids(data_dir))
        )

    restored = result.assign(
        claim_amount=result.original_amount, **{LABEL: original[LABEL]}
    )
    pd.testing.assert_frame_equal(sort_by_claim_id(restored), original)
    pd.testing.assert_frame_equal(
        sort_by_claim_id(result[~is_inflated]), sort_by_claim_id(original[~is_inflated])
    )
    assert result[LABEL][is_inflated].eq(True).all()
    assert result.claim_amount.isna().equals(original.claim_amount.isna())
    inflated_claims = result[is_inflated & (result.original_amount >= 50_000)]
    factors = inflated_claims.claim_amount / inflated_claims.original_amount
    assert factors.between(low - 0.01, high + 0.01).all()
    assert (inflated_claims.claim_amount % 1_000 == 0).all()
    assert_mean(factors, (low + high) / 2)


@pytest.mark.parametrize(("count", "spikes"), [(33, 0), (100, 2), (300, 4)])
def test_spike_count_rounds_half_to_even(spark, count, spikes):
    unlabelled = make_claims_df(spark, age=[1] * count).drop(LABEL)
    assert inject_spikes(unlabelled).where("spiked").where(LABEL).count() == spikes


def test_bursts(spark, data_dir):
    original = read_frame(data_dir, "claims")
    result = to_frame(generating.inject_bursts(spark, data_dir))
    pd.testing.assert_frame_equal(
        sort_by_claim_id(result[~result.is_new]), sort_by_claim_id(original)
    )

    bursts = result[result.is_new]
    max_id = int(original.claim_id.str.extract(r"^CLM(\d{6,})$")[0].astype(float).max())
    assert set(bursts.claim_id) == {
        f"CLM{max_id + n:06d}" for n in range(1, len(bursts) + 1)
    }
    assert bursts[LABEL].eq(True).all()
    assert_well_formed(bursts, data_dir)
    assert days(bursts.report_date - bursts.visit_date).between(1, 10).all()
    visits = bursts.groupby("patient_id").visit_date
    assert len(visits) == math.ceil(len(read_frame(data_dir, "members")) / 200)
    assert (
        visits.size().between(6, 10).all()
        and (days(visits.max() - visits.min()) <= 15).all()
    )


def test_shuffle(spark, data_dir):
    shuffled = to_frame(generating.seeded_shuffle(spark, data_dir))
    pd.testing.assert_frame_equal(
        sort_by_claim_id(shuffled), sort_by_claim_id(read_frame(data_dir, "claims"))
    )
    assert sorted(shuffled.position) == list(range(1, len(shuffled) + 1))
    for series in (shuffled.claim_id.rank(), shuffled[LABEL].astype(float)):
        assert abs(shuffled.position.corr(series)) < 5 / math.sqrt(len(shuffled))


def test_labelled_dataset(spark, data_dir, tmp_path):
    claims = sort_by_claim_id(
        to_frame(generating.synth_labelled_claims(spark, data_dir, str(tmp_path)))
    )
    legitimate = sort_by_claim_id(to_frame(generating.synth_claims(spark, data_dir)))
    assert list(claims.claim_id) == [f"CLM{n:06d}" for n in range(1, len(claims) + 1)]
    assert_well_formed(claims, data_dir)

    base = claims[: len(legitimate)]
    bursts = claims[len(legitimate) :]
    is_spiked = base.claim_amount / legitimate.claim_amount > 4.75
    assert is_spiked.sum() == round(Fraction(15, 1000) * len(base))
    assert base[LABEL].equals(
        is_spiked | base.provider_id.isin(read_pool_provider_ids(data_dir))
    )
    assert (
        bursts[LABEL].all() and bursts.groupby("patient_id").size().between(6, 10).all()
    )

    exported = pd.concat(
        map(pd.read_csv, sorted(tmp_path.rglob("*.csv"))), ignore_index=True
    )
    assert abs(np.corrcoef(exported.index, exported.claim_id.rank())[0, 1]) < 0.15
    summary = CommitFolder(spark, str(tmp_path)).latest().read("summary").first()
    assert (summary.claim_count, summary.labelled_count) == (
        len(claims),
        claims[LABEL].sum(),
    )


def test_backtest_report_matches_scoring_claims_with_injected_fraud(
    spark, data_dir, tmp_path
):
    report = generating.planted_fraud_backtest(spark, data_dir, str(tmp_path)).collect()
    scored = to_frame(
        score_claims(CommitFolder(spark, str(tmp_path)).latest().read("planted"))
    )
    pattern_masks = {
        "markup": scored.marked_up,
        "spike": scored.spiked,
        "burst": scored.is_new,
    }
    pattern_masks["none"] = ~(scored.marked_up | scored.spiked | scored.is_new)
    flags = {
        pattern: scored.is_flagged[mask] for pattern, mask in pattern_masks.items()
    }
    assert report == [
        (name, len(f), f.sum(), pytest.approx(f.mean())) for name, f in flags.items()
    ]

    legitimate = (
        read_frame(data_dir, "claims")
        .drop_duplicates("claim_id")
        .query(f"{LABEL} == False")
    )
    assert (
        len(flags["markup"])
        == legitimate.provider_id.isin(read_pool_provider_ids(data_dir)).sum()
    )
    assert len(flags["spike"]) == round(Fraction(15, 1000) * len(legitimate))
    assert flags["burst"].all() and flags["spike"].mean() > 0.8


@pytest.mark.parametrize(
    "make",
    [
        generating.synth_members,
        generating.synth_labelled_claims,
        generating.inject_spikes,
        generating.seeded_shuffle,
    ],
)
def test_seeded_output_ignores_input_order_and_partitioning(
    spark, awkward_dir, tmp_path, make
):
    reversed_tables = {
        name: records[::-1] for name, records in make_edge_case_tables().items()
    }
    expected = make(spark, awkward_dir).toArrow()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(
            make(spark, write_tables(tmp_path, reversed_tables)), expected
        )
