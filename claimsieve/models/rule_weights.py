"""Fit rule weights with a logistic regression of the fraud label on the three rule flags."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from claimsieve.rules.settings import RULE_FLAGS
from claimsieve.schema import LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import literal_table

_MOST_STEPS = 1_000


def fit_rule_weights(
    scored: DataFrame, folder: str, l2_penalty: float = 0.0005
) -> DataFrame:
    """Return the labelled row count and fitted `fraud_probability` for every flag combination.

    Unobserved combinations are included. The fit minimises the mean log loss plus `l2_penalty`
    times the sum of the squared weights. It needs only two counts per combination, which Spark
    aggregates in one pass. The intercept and weights are saved to the `weights` table in `folder`.
    """
    spark = scored.sparkSession
    flags = list(RULE_FLAGS.values())
    counts = scored.groupBy(*flags).agg(F.count(LABEL), count_if(LABEL)).collect()
    counts_by_flags = {
        tuple(combination): (total, frauds) for *combination, total, frauds in counts
    }
    combinations = list(itertools.product((False, True), repeat=len(flags)))
    row_counts, fraud_counts = np.array(
        [counts_by_flags.get(combination, (0, 0)) for combination in combinations]
    ).T

    design = np.array(
        [(True, *combination) for combination in combinations], dtype=float
    )
    weights = _fit_weights(design, row_counts, fraud_counts, l2_penalty)
    terms = zip(("intercept", *flags), weights.tolist())
    CommitFolder(spark, folder).replace(
        {"weights": literal_table(spark, terms, "term", "weight")}
    )

    predictions = zip(
        combinations, row_counts.tolist(), _sigmoid(design @ weights).tolist()
    )
    records = [
        (*combination, count, probability)
        for combination, count, probability in predictions
    ]
    result = literal_table(spark, records, *flags, "training_rows", "fraud_probability")
    return result.withColumn("training_rows", col("training_rows").cast("long"))


def _fit_weights(
    design: np.ndarray, rows: np.ndarray, fraud_counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method. Single-class data gives an infinite intercept and zero weights."""
    weights = np.zeros(design.shape[1])
    if fraud_counts.sum() in (0, rows.sum()):
        weights[0] = np.inf if fraud_counts.sum() else -np.inf
        return weights
    ridge = np.diag([0.0] + [2 * l2_penalty * rows.sum()] * (len(weights) - 1))
    for _ in range(_MOST_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (rows * probabilities - fraud_counts) + ridge @ weights
        hessian = (
            design.T * (rows * probabilities * (1 - probabilities))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        max_change = np.abs(design @ step).max()
        # Damp the step so no log odds change by more than 1, which prevents overshooting.
        weights -= step / max(max_change, 1.0)
        if max_change < 1e-9:
            return weights
    raise ArithmeticError(f"the weights did not converge in {_MOST_STEPS} steps")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
