"""Summaries for the employers that sponsor the scheme."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, get, grouping_id, lit

from claimsieve.functions.measures import total
from claimsieve.functions.periods import month_start
from claimsieve.reports.panels import count_and_amount_aggs
from claimsieve.rules.settings import RULE_FLAGS

# Rollup level names, indexed by grouping id.
_ROLLUP_LEVELS = ["employer_month", "employer", "month", "total"]


def employer_summary(scored: DataFrame) -> DataFrame:
    """Aggregate claims, amounts, and per-rule and overall flags by employer, including null."""
    return scored.groupBy("employer_id").agg(
        *count_and_amount_aggs(),
        *[count_if(flag).alias(f"{rule}_flags") for rule, flag in RULE_FLAGS.items()],
        count_if("is_flagged").alias("flagged_count"),
    )


def employer_monthly_rollup(scored: DataFrame) -> DataFrame:
    """Aggregate claims, flags, distinct patients and amounts by employer and visit month.

    Includes subtotals for each dimension and a grand total.
    """
    return (
        scored.withColumn("visit_month", month_start("visit_date"))
        .cube("employer_id", "visit_month")
        .agg(
            get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            count("*").alias("claim_count"),
            count_if("is_flagged").alias("flagged_count"),
            count_distinct("patient_id").alias("patient_count"),
            total("claim_amount").alias("total_amount"),
            total("claim_amount", where="is_flagged").alias("flagged_total"),
        )
        .select(
            "level",
            "employer_id",
            "visit_month",
            "claim_count",
            "flagged_count",
            "patient_count",
            "total_amount",
            "flagged_total",
        )
    )
