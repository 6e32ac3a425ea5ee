"""Evaluate rule flags against the ground-truth label. A null label counts as neither class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.measures import (
    ColumnOrName,
    as_column,
    safe_divide,
    sum_counts,
    total,
)
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.reports.worklist import worklist_sort_order
from claimsieve.rules.settings import RULE_FLAGS
from claimsieve.schema import LABEL
from claimsieve.sources.tables import literal_table

AGE_BANDS = ((0, 17), (18, 39), (40, 59), (60, 70))


def confusion_counts(
    flag: ColumnOrName = "is_flagged", weight: str | None = None
) -> list[Column]:
    """Return `tp`, `fp` and `fn` aggregates. `weight` names a column of per-row claim counts."""
    flag, is_fraud = as_column(flag), col(LABEL)
    outcomes = {"tp": flag & is_fraud, "fp": flag & ~is_fraud, "fn": ~flag & is_fraud}
    return [
        sum_counts(weight or lit(1), where=cond).alias(name)
        for name, cond in outcomes.items()
    ]


def precision_recall_columns() -> dict[str, Column]:
    """Derive `precision` and `recall` from `confusion_counts` columns; 0 for a zero denominator."""
    return {
        "precision": safe_divide("tp", col("tp") + col("fp")),
        "recall": safe_divide("tp", col("tp") + col("fn")),
    }


def precision_recall(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion counts, precision and recall of `is_flagged`."""
    return scored.agg(*confusion_counts()).withColumns(precision_recall_columns())


def label_counts() -> list[Column]:
    """Return `claim_count`, `labelled_count`, `unknown_count` and `labelled_pct` aggregates."""
    return [
        count("*").alias("claim_count"),
        count_if(LABEL).alias("labelled_count"),
        count_if(isnull(LABEL)).alias("unknown_count"),
        safe_divide(100 * count_if(LABEL), count("*")).alias("labelled_pct"),
    ]


def label_prevalence(claims: DataFrame) -> DataFrame:
    """Return a one-row summary of total, fraud-labelled and unlabelled claims."""
    return claims.agg(*label_counts())


def rule_contribution(scored: DataFrame) -> DataFrame:
    """Compute each rule's standalone metrics and the true and false positives unique to it."""
    one_rule_fired = sum(col(flag).cast("int") for flag in RULE_FLAGS.values()) == 1
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            count_if(flag).alias("flagged_count"),
            *confusion_counts(flag),
            count_if(col(flag) & one_rule_fired & col(LABEL)).alias("sole_tp"),
            count_if(col(flag) & one_rule_fired & ~col(LABEL)).alias("sole_fp"),
        )
        for rule, flag in RULE_FLAGS.items()
    ]
    return (
        scored.agg(array(*rule_metrics).alias("rules"))
        .select(inline("rules"))
        .withColumns(precision_recall_columns())
        .select(
            "rule",
            "flagged_count",
            "tp",
            "fp",
            "fn",
            *precision_recall_columns(),
            "sole_tp",
            "sole_fp",
        )
    )


def confusion_by_segment(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and flag rate per category, employer, gender and age band."""
    bands = [
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    ]
    dimensions = {
        "category": col("diagnosis_category"),
        "employer": col("employer_id"),
        "gender": col("gender"),
        "age": coalesce(*bands, when(isnotnull("age"), "other")),
    }
    return (
        scored.withColumns(dimensions)
        .groupBy(*dimensions, "is_flagged", LABEL)
        .agg(count("*").alias("claims"))
        .unpivot(
            ["is_flagged", LABEL, "claims"], list(dimensions), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(
            sum_counts("claims").alias("claim_count"),
            *confusion_counts(weight="claims"),
            sum_counts("claims", where=~col("is_flagged") & ~col(LABEL)).alias("tn"),
            safe_divide(
                sum_counts("claims", where="is_flagged"), sum_counts("claims")
            ).alias("flag_rate"),
        )
    )


def review_budget_curve(scored: DataFrame) -> DataFrame:
    """Compute the cumulative fraud found by reviewing the top 1% to 100% of the worklist."""
    flagged = scored.filter("is_flagged").select("claim_id", "claim_amount", LABEL)
    worklist = with_row_numbers(flagged, *worklist_sort_order())
    buckets = (
        worklist.withColumn("listed", worklist.agg(count("*")).scalar())
        # Bucket each row by the smallest budget b where ceil(listed * b / 100) >= position.
        .groupBy(
            expr("100 * (position - 1) div listed + 1").cast("int").alias("from_pct")
        ).agg(
            count("*").alias("claims"),
            count_if(LABEL).alias("frauds"),
            total("claim_amount", where=LABEL).alias("amount"),
        )
    )
    placeholder_bucket = literal_table(scored.sparkSession, [(1,)], "from_pct")
    curve = (
        buckets.unionByName(placeholder_bucket, allowMissingColumns=True)
        .withColumn("budget_pct", explode(sequence("from_pct", lit(100))))
        .groupBy("budget_pct")
        .agg(
            sum_counts("claims").alias("reviewed"),
            sum_counts("frauds").alias("fraud_found"),
            total("amount").alias("fraud_amount"),
        )
    )
    total_fraud_count = scored.filter(LABEL).agg(count("*")).scalar()
    return curve.withColumn("recall", safe_divide("fraud_found", total_fraud_count))


def bootstrap_precision_recall(
    scored: DataFrame, *, resamples: int = 500, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Estimate precision and recall with confidence intervals from a provider-level bootstrap.

    Fraud clusters by provider, so resampling individual claims would make the intervals too
    narrow. This Poisson bootstrap draws an independent weight per provider and resample, so claims
    are aggregated to one row per provider once and no resample is ever materialized.
    """
    count_cols = ("tp", "fp", "fn")
    poisson_weight = RandomDraws(seed, "provider_id", "resample").resample_weight(
        "provider"
    )
    # Resample 0 gives every provider a weight of 1, which yields the point estimate.
    is_estimate = col("resample") == 0
    resample_counts = (
        scored.groupBy("provider_id")
        .agg(*confusion_counts())
        .filter(greatest(*count_cols) > 0)
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("weight", when(is_estimate, 1).otherwise(poisson_weight))
        .groupBy("resample")
        .agg(*[F.sum(col(name) * col("weight")).alias(name) for name in count_cols])
    )
    tail_prob = (1 - confidence) / 2
    metrics = [
        struct(
            lit(metric).alias("metric"),
            F.max(when(is_estimate, rate)).alias("estimate"),
            percentile(when(~is_estimate, rate), tail_prob).alias("low"),
            percentile(when(~is_estimate, rate), 1 - tail_prob).alias("high"),
        )
        for metric, rate in precision_recall_columns().items()
    ]
    return (
        resample_counts.agg(array(*metrics).alias("rows"))
        .select(inline("rows"))
        .fillna(0.0)
    )
