"""Evaluate the models on holdout claims and check for data leakage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, when

from claimsieve.models import fraud, rule_weights, scorecard
from claimsieve.models.expected_cost import compare_with_expected_cost
from claimsieve.models.peer_clusters import cluster_providers
from claimsieve.models.rule_weights import fit_rule_weights
from claimsieve.models.scorecard import Scorecard
from claimsieve.plans import learning
from claimsieve.plans.dates import HOLDOUT_START
from claimsieve.plans.definitions import load_sql_definition
from claimsieve.rules.settings import RULE_FLAGS
from claimsieve.schema import CLAIM_COLUMNS, LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import literal_table, read_claims, read_table
from tests.support.books import make_claims_df, day, read_frame, to_frame
from tests.support.comparison import assert_same_table, run_sql

FLAGS = list(RULE_FLAGS.values())


def compute_auc(scores, labels):
    has_label = labels.notna()
    ranks = scores[has_label].rank(na_option="top")
    is_fraud = labels[has_label].astype(bool)
    u_statistic = ranks[is_fraud].sum() - is_fraud.sum() * (is_fraud.sum() + 1) / 2
    return u_statistic / (is_fraud.sum() * (~is_fraud).sum())


def read_distinct_claims(data_dir):
    scored = run_sql(load_sql_definition("scored_claims"), data_dir).to_pandas()
    return scored.drop_duplicates("claim_id").set_index("claim_id")


def join_claims(result, data_dir):
    indexed_result = to_frame(result).set_index("claim_id", verify_integrity=True)
    return indexed_result.join(read_distinct_claims(data_dir))


def is_holdout():
    return col("visit_date") >= HOLDOUT_START


def test_classifier_outperforms_rules_without_label_leakage(spark, data_dir, tmp_path):
    result = learning.fraud_classifier(spark, data_dir, str(tmp_path))
    holdout = join_claims(result, data_dir)
    all_claims = read_distinct_claims(data_dir)
    assert set(holdout.index) == set(
        all_claims.index[all_claims.visit_date >= HOLDOUT_START]
    )
    assert holdout.fraud_probability.between(0, 1).all()
    auc_scores = {
        "model": compute_auc(holdout.fraud_probability, holdout[LABEL]),
        "rules": compute_auc(holdout.is_flagged, holdout[LABEL]),
    }
    assert auc_scores["model"] > auc_scores["rules"]
    reported = CommitFolder(spark, str(tmp_path / "results")).latest().read("quality")
    assert dict(reported.select("ranking", "auc").collect()) == pytest.approx(
        auc_scores, abs=1e-4
    )

    flipped = read_claims(spark, data_dir).withColumn(LABEL, col(LABEL) != is_holdout())
    rerun_result = fraud.predict_fraud_probability(
        flipped.repartition(3), HOLDOUT_START, str(tmp_path)
    )
    assert_same_table(rerun_result, result)


def test_audit_priorities_detect_fraud_without_label_column(spark, data_dir, tmp_path):
    claims = read_claims(spark, data_dir).drop(LABEL)
    audits = read_table(spark, data_dir, "claim_audits")
    result = fraud.predict_audit_priorities(claims, audits, str(tmp_path))
    ranked = join_claims(result, data_dir)
    resolved_ids = (
        read_frame(data_dir, "claim_audits")
        .query("verdict in ('fraud', 'clean')")
        .claim_id
    )
    assert set(ranked.index) == set(read_distinct_claims(data_dir).index) - set(
        resolved_ids
    )
    assert ranked.priority.between(0, 1).all()
    assert compute_auc(ranked.priority, ranked[LABEL]) > 0.85


def test_anomaly_scores_detect_fraud_without_label_column(spark, data_dir):
    ranked = join_claims(
        fraud.compute_anomaly_scores(read_claims(spark, data_dir).drop(LABEL)), data_dir
    )
    assert (
        len(ranked) == len(read_distinct_claims(data_dir))
        and np.isfinite(ranked.anomaly_score).all()
    )
    assert compute_auc(ranked.anomaly_score, ranked[LABEL]) > 0.85
    feature_columns = [
        name for name in CLAIM_COLUMNS if name not in ("claim_id", LABEL)
    ]
    assert (
        ranked.groupby(feature_columns, dropna=False).anomaly_score.nunique().max() == 1
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.0), ([False] * 3, 0.0), ([True] * 3, 1.0)]
)
def test_scorecard_predicts_base_rate_when_a_class_is_missing(spark, labels, share):
    train_df = make_claims_df(spark, age=range(len(labels)), **{LABEL: labels})
    model = Scorecard.fit(train_df, {"age": 2}, LABEL)
    assert Scorecard.from_table(model.to_table(spark)) == model
    assert (
        make_claims_df(spark, age=[0, 2]).select(model.probability()).collect()
        == [(share,)] * 2
    )


def test_rule_weights_minimise_regularised_loss(spark, data_dir, tmp_path):
    fitted = to_frame(learning.rule_weight_model(spark, data_dir, str(tmp_path)))
    coefficients = dict(
        CommitFolder(spark, str(tmp_path)).latest().read("weights").collect()
    )
    weights = np.array([coefficients[flag] for flag in FLAGS])
    log_odds = coefficients["intercept"] + fitted[FLAGS].to_numpy(float) @ weights
    assert len(fitted.drop_duplicates(FLAGS)) == 8
    assert list(fitted.fraud_probability) == pytest.approx(1 / (1 + np.exp(-log_odds)))

    scored = run_sql(load_sql_definition("scored_claims"), data_dir).to_pandas()
    train_df = scored.dropna(subset=LABEL).merge(fitted)
    assert (
        train_df.groupby(FLAGS)
        .claim_id.transform("size")
        .equals(train_df.training_rows)
    )
    errors = train_df.fraud_probability - train_df[LABEL].astype(float)
    gradient = (
        errors @ train_df[FLAGS].to_numpy(float) / len(train_df) + 2 * 0.0005 * weights
    )
    assert [errors.mean(), *gradient] == pytest.approx([0] * 4, abs=1e-10)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [((True, True), 1, 1), ((False, True), 0, 1)]
)
def test_rule_weights_with_one_class_or_perfect_separation(
    spark, tmp_path, labels, low, high
):
    rows = [(flag, flag, flag, label) for flag, label in zip((False, True), labels)]
    fitted = to_frame(
        fit_rule_weights(literal_table(spark, rows, *FLAGS, LABEL), str(tmp_path))
    )
    probability_range = fitted.fraud_probability.min(), fitted.fraud_probability.max()
    assert probability_range == pytest.approx((low, high), abs=0.01)


def test_expected_cost_outperforms_category_means_without_leakage(
    spark, data_dir, tmp_path
):
    result = learning.expected_cost_model(spark, data_dir, str(tmp_path))
    holdout = join_claims(result.drop("claim_amount"), data_dir)
    positive_claims = read_distinct_claims(data_dir).query("claim_amount > 0")
    train_df = positive_claims[positive_claims.visit_date < HOLDOUT_START]
    assert set(holdout.index) == set(
        positive_claims.index[positive_claims.visit_date >= HOLDOUT_START]
    )
    assert (holdout.expected_amount > 0).all()
    assert holdout.cost_ratio.equals(holdout.claim_amount / holdout.expected_amount)
    means = holdout.diagnosis_category.map(
        train_df.groupby("diagnosis_category").claim_amount.mean()
    )
    baseline_mae = (
        (holdout.claim_amount - means.fillna(train_df.claim_amount.mean())).abs().mean()
    )
    assert (holdout.claim_amount - holdout.expected_amount).abs().mean() < baseline_mae

    tripled = col("claim_amount") * when(is_holdout(), 3).otherwise(1)
    claims = (
        read_claims(spark, data_dir).withColumn("claim_amount", tripled).drop(LABEL)
    )
    providers = read_table(spark, data_dir, "providers")
    rerun_result = compare_with_expected_cost(
        claims, providers, HOLDOUT_START, str(tmp_path)
    )
    assert_same_table(
        *(df.select("claim_id", "expected_amount") for df in (rerun_result, result))
    )


@pytest.mark.parametrize(("first_visit", "expected"), [(0, 100_000), (400, None)])
def test_expected_cost_with_at_most_one_training_row(
    spark, awkward_dir, tmp_path, first_visit, expected
):
    claims = make_claims_df(
        spark,
        visit_date=map(day, [first_visit, 400, 400]),
        diagnosis_category=["a", "a", None],
    )
    providers = read_table(spark, awkward_dir, "providers")
    result = compare_with_expected_cost(
        claims, providers, HOLDOUT_START, str(tmp_path)
    ).collect()
    assert len(result) >= 2
    assert all(row.expected_amount == pytest.approx(expected) for row in result)


def find_best_clustering(profiles, num_clusters=4, restarts=200):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(restarts):
        centroids = profiles[rng.choice(len(profiles), num_clusters, replace=False)]
        for _ in range(20):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_peer_clusters_have_low_inertia_and_per_cluster_z_scores(
    spark, data_dir, tmp_path
):
    actual = to_frame(learning.provider_peer_clusters(spark, data_dir, str(tmp_path)))
    actual = actual.set_index("provider_id").sort_index()
    claims = read_frame(data_dir, "claims").merge(
        read_frame(data_dir, "category_costs")
    )
    claims = claims.dropna(subset=["provider_id", "claim_amount"])
    profiles = pd.crosstab(
        claims.provider_id, claims.diagnosis_category, normalize="index"
    )
    assert list(actual.index) == list(profiles.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    clusters = profiles.groupby(actual.cluster)
    inertia = ((profiles - clusters.transform("mean")) ** 2).to_numpy().sum()
    assert inertia <= 1.2 * find_best_clustering(profiles.to_numpy())

    stored_profiles = (
        CommitFolder(spark, str(tmp_path)).latest().read("profiles").collect()
    )
    mean_profiles = {
        key: share for key, share in clusters.mean().stack().items() if share
    }
    assert {row[:2]: row.mean_share for row in stored_profiles} == pytest.approx(
        mean_profiles
    )
    means = claims.groupby("provider_id").claim_amount.mean()
    peers = means.groupby(actual.cluster)
    z_scores = (means - peers.transform("mean")) / peers.transform("std")
    assert list(actual.peer_z) == pytest.approx(list(z_scores), nan_ok=True)
    assert list(actual.flagged) == list(z_scores > 2.5)


def test_clustering_scales_to_5000_categories(spark, tmp_path):
    provider = col("id") % 40
    visit = floor(col("id") / 40)
    category = when(visit % 2 == 0, provider % 4).otherwise(
        floor(visit / 2) * 40 + provider
    )
    claims = spark.range(10_000).select(
        provider.cast("string").alias("provider_id"),
        category.cast("string").alias("diagnosis_category"),
        lit(1.0).alias("claim_amount"),
    )
    categories = claims.select("diagnosis_category").distinct()
    assert categories.count() == 5_000
    actual = cluster_providers(claims, categories, str(tmp_path)).collect()
    assert len(actual) == 40 and {row.cluster for row in actual} == {0, 1, 2, 3}
    assert len({(int(row.provider_id) % 4, row.cluster) for row in actual}) == 4


def test_kmeans_raises_on_non_convergence(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("claimsieve.models.peer_clusters._MOST_ITERATIONS", 1)
    tables = [
        spark.read.parquet(f"{sample_dir}/{n}.parquet")
        for n in ("claims", "category_costs")
    ]
    with pytest.raises(ArithmeticError, match="converge"):
        cluster_providers(*tables, str(tmp_path))


def test_solvers_raise_on_non_convergence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scorecard, "_MOST_ITERATIONS", 1)
    monkeypatch.setattr(rule_weights, "_MOST_STEPS", 1)
    train_df = literal_table(spark, [(False,) * 4, (True,) * 4], *FLAGS, LABEL)
    with pytest.raises(ArithmeticError, match="converge"):
        fit_rule_weights(train_df, str(tmp_path))
    with pytest.raises(ArithmeticError, match="converge"):
        Scorecard.fit(
            make_claims_df(spark, age=[0, 1], **{LABEL: [False, True]}),
            {"age": 1},
            LABEL,
        )


def test_equal_profiles_share_cluster_when_k_exceeds_distinct_count(
    spark, awkward_dir, tmp_path
):
    categories = list(itertools.islice(itertools.cycle(["Dental", "Flat"]), 6))
    claims = make_claims_df(spark, provider_id="abcdef", diagnosis_category=categories)
    costs = read_table(spark, awkward_dir, "category_costs")
    actual = to_frame(cluster_providers(claims, costs, str(tmp_path))).sort_values(
        "provider_id"
    )
    assert sorted(actual.groupby("cluster").provider_id.sum()) == ["ace", "bdf"]
