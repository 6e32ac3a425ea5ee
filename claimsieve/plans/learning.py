"""Queries that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.models import fraud
from claimsieve.models.expected_cost import compare_with_expected_cost
from claimsieve.models.peer_clusters import cluster_providers
from claimsieve.models.rule_weights import fit_rule_weights
from claimsieve.plans.dates import HOLDOUT_START
from claimsieve.plans.screening import scored_claims
from claimsieve.sources.tables import read_claims, read_tables
from claimsieve.sources.workspace import new_shared_path


def fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier labelled claims and predict each holdout claim's fraud probability."""
    output = output or new_shared_path(spark, "fraud-classifier")
    return fraud.predict_fraud_probability(
        read_claims(spark, data_dir), HOLDOUT_START, output
    )


def audit_priority_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on existing audit results and predict each unaudited claim's audit priority."""
    claims, audits = read_tables(spark, data_dir, "claims", "claim_audits")
    return fraud.predict_audit_priorities(
        claims, audits, output or new_shared_path(spark, "audit-priority")
    )


def unsupervised_claim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each claim."""
    return fraud.compute_anomaly_scores(read_claims(spark, data_dir))


def rule_weight_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the fraud probability for each combination of rule flags."""
    return fit_rule_weights(
        scored_claims(spark, data_dir), output or new_shared_path(spark, "rule-weights")
    )


def expected_cost_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each holdout claim's amount with its expected cost."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    output = output or new_shared_path(spark, "expected-cost")
    return compare_with_expected_cost(claims, providers, HOLDOUT_START, output)


def provider_peer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster providers into four peer groups by case mix and apply the provider rule in each."""
    claims, category_costs = read_tables(spark, data_dir, "claims", "category_costs")
    return cluster_providers(
        claims, category_costs, output or new_shared_path(spark, "peer-clusters")
    )
