"""Queries for rule evaluation and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.evaluation import accuracy, audits, replay, tuning
from claimsieve.plans.dates import HOLDOUT_START, QUARTER_ENDS
from claimsieve.rules.scoring import FittedRules, flag_claims
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import read_claims, read_tables
from claimsieve.sources.workspace import new_shared_path


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the claims are labelled as fraud."""
    return accuracy.label_prevalence(read_claims(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rules' true positives, false positives, false negatives, precision and recall."""
    return accuracy.precision_recall(flag_claims(read_claims(spark, data_dir)))


def bootstrap_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall with 95% bootstrap intervals, clustered by provider."""
    return accuracy.bootstrap_precision_recall(
        flag_claims(read_claims(spark, data_dir))
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per category, employer, gender and age band."""
    return accuracy.confusion_by_segment(flag_claims(read_claims(spark, data_dir)))


def rule_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's standalone accuracy and the impact of removing it."""
    return accuracy.rule_contribution(flag_claims(read_claims(spark, data_dir)))


def review_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fraud detected by fraction of the worklist reviewed."""
    return accuracy.review_budget_curve(flag_claims(read_claims(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's true and false positives at several values of its thresholds."""
    return tuning.threshold_sweep(read_claims(spark, data_dir))


def rule_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune all thresholds jointly on earlier visits and evaluate them on the holdout set."""
    return tuning.grid_search(read_claims(spark, data_dir), HOLDOUT_START)


def quarter_end_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the screening as of each quarter end and report the flags that changed."""
    return replay.replay_screening(read_claims(spark, data_dir), QUARTER_ENDS)


def audit_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draw and write a reproducible audit sample of claims, stratified by the triggered rules."""
    sample = audits.sample_claims_for_audit(flag_claims(read_claims(spark, data_dir)))
    folder = CommitFolder(spark, output or new_shared_path(spark, "audit-sample"))
    return folder.replace({"sample": sample}).read("sample")


def audit_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each rule's audited claims that were confirmed as fraud."""
    claims, audit_results = read_tables(spark, data_dir, "claims", "claim_audits")
    return audits.audit_precision(claims, audit_results, FittedRules.fit(claims))
