"""Rank claims by fraud risk using labels, audit outcomes or unsupervised anomaly detection."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    rint,
    sqrt,
    try_divide,
)

from claimsieve.evaluation.audits import latest_audit_outcomes
from claimsieve.functions.measures import sum_counts
from claimsieve.models.scorecard import Scorecard
from claimsieve.models.signals import MAX_LEVELS, with_signals
from claimsieve.operators.lookup import attach_rare
from claimsieve.rules.scoring import score_claims
from claimsieve.rules.settings import RULE_FLAGS
from claimsieve.schema import LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import run_concurrently, materialize

_SIGNAL_INPUTS = (
    "patient_id",
    "provider_id",
    "diagnosis_category",
    "claim_amount",
    "visit_date",
    "report_date",
)


def predict_fraud_probability(
    claims: DataFrame, train_before: date, folder: str
) -> DataFrame:
    """Train on labelled visits before `train_before` and predict fraud from that date onward.

    The features are the signals and the three rule flags. The model is saved under `folder/model`
    and reloaded for scoring. `folder/results` holds the `probabilities` table and a `quality` table
    with the holdout ROC AUC of the model and of the rules.
    """
    spark = claims.sparkSession
    distinct_claims = deduplicate_claims(claims, *_SIGNAL_INPUTS, LABEL)
    scored = score_claims(claims, judged=distinct_claims)
    signals = with_signals(
        materialize(scored.select(*distinct_claims.columns, *RULE_FLAGS.values()))
    )
    max_levels = {**MAX_LEVELS, **dict.fromkeys(RULE_FLAGS.values(), 1)}
    feature_cols = [col(signal).cast("int") for signal in max_levels]
    features = materialize(
        signals.select("claim_id", "visit_date", LABEL, *feature_cols)
    )
    train_df = features.filter((col("visit_date") < train_before) & isnotnull(LABEL))
    model = _fit_and_reload(train_df, max_levels, LABEL, folder)

    holdout_df = features.filter(col("visit_date") >= train_before).withColumns(
        {
            "model": model.probability(),
            "rules": greatest(*RULE_FLAGS.values()).cast("double"),
        }
    )
    results = {
        "probabilities": holdout_df.select(
            "claim_id", col("model").alias("fraud_probability")
        ),
        "quality": compute_roc_auc(holdout_df, "model", "rules"),
    }
    return (
        CommitFolder(spark, f"{folder}/results").replace(results).read("probabilities")
    )


def predict_audit_priorities(
    claims: DataFrame, audits: DataFrame, folder: str
) -> DataFrame:
    """Train on audit outcomes only and assign each unaudited claim a `priority` from 0 to 1.

    The model is saved under `folder/model` and reloaded for scoring.
    """
    signals, outcomes = run_concurrently(
        claims.sparkSession,
        lambda: _distinct_with_signals(claims),
        lambda: materialize(latest_audit_outcomes(audits)),
    )
    signals = materialize(signals.select("claim_id", *MAX_LEVELS))
    features = attach_rare(signals, (outcomes, ["claim_id"]))
    is_audited = isnotnull("found_fraud")
    model = _fit_and_reload(
        features.filter(is_audited), MAX_LEVELS, "found_fraud", folder
    )
    return features.filter(~is_audited).select(
        "claim_id", model.probability().alias("priority")
    )


def compute_anomaly_scores(claims: DataFrame) -> DataFrame:
    """Compute an unsupervised `anomaly_score` for each distinct claim.

    A signal's surprisal is the negative log of the fraction of claims at the same or a higher
    level (as in ECOD, Li et al., 2022). The score is the L2 norm of the surprisals, so one rare
    signal outweighs several common ones.
    """
    features = materialize(
        _distinct_with_signals(claims).select("claim_id", *MAX_LEVELS)
    )
    tail_counts = features.agg(
        *[
            array(*[count_if(col(signal) >= level) for level in range(max_level + 1)])
            for signal, max_level in MAX_LEVELS.items()
        ]
    ).first()
    surprisals = [
        get(lit([math.log((counts[0] + 1) / (count + 1)) for count in counts]), signal)
        for signal, counts in zip(MAX_LEVELS, tail_counts)
    ]
    score = sqrt(sum(surprisal**2 for surprisal in surprisals))
    return features.select("claim_id", score.alias("anomaly_score"))


def compute_roc_auc(df: DataFrame, *score_cols: str) -> DataFrame:
    """Compute the ROC AUC of each score column, counting ties as half.

    Scores must lie in [0, 1]. They are rounded to six decimals to bound the size of the sort.
    """
    cumulative_window = Window.partitionBy("ranking").orderBy("score")
    concordant_pairs = col("frauds") * (
        F.sum("honest").over(cumulative_window) - col("honest") / 2
    )
    return (
        df.filter(isnotnull(LABEL))
        .unpivot(LABEL, list(score_cols), "ranking", "score")
        .groupBy("ranking", rint(col("score") * 1e6).alias("score"))
        .agg(count_if(LABEL).alias("frauds"), count_if(~col(LABEL)).alias("honest"))
        .withColumn("wins", concordant_pairs)
        .groupBy("ranking")
        .agg(
            (sum_counts("frauds") + sum_counts("honest")).alias("labelled_claims"),
            try_divide(F.sum("wins"), 1.0 * F.sum("frauds") * F.sum("honest")).alias(
                "auc"
            ),
        )
    )


def _distinct_with_signals(claims: DataFrame) -> DataFrame:
    return with_signals(materialize(deduplicate_claims(claims, *_SIGNAL_INPUTS)))


def _fit_and_reload(
    train_df: DataFrame, max_levels: dict[str, int], label: str, folder: str
) -> Scorecard:
    spark = train_df.sparkSession
    model = Scorecard.fit(train_df, max_levels, label)
    commit = CommitFolder(spark, f"{folder}/model").replace(
        {"scorecard": model.to_table(spark)}
    )
    return Scorecard.from_table(commit.read("scorecard"))
