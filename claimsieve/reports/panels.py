"""Summary panels for the dashboard.

All saved filters are computed in a single pass over the scored claims. Claims are pre-aggregated
by employer, and only those partial aggregates are joined to the filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from claimsieve.functions.measures import safe_divide, sum_counts, total
from claimsieve.functions.text import format_count, percent_text, rupiah_text
from claimsieve.operators.numbering import materialize_with_row_numbers, top_k_per_group
from claimsieve.reports.selection import expand_by_saved_filter
from claimsieve.rules.settings import RULE_FLAGS


def employer_options(claims: DataFrame) -> DataFrame:
    """Return the distinct employers available as report filters, numbered in ascending order."""
    return materialize_with_row_numbers(
        claims.select("employer_id").dropna().distinct(), "employer_id"
    )


def portfolio_kpis(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Compute total and flagged claim counts and amounts per saved filter, 0 if no claims match."""
    partial_totals = expand_by_saved_filter(_employer_totals(scored), saved_filters)
    claim_count = sum_counts("claims")
    flagged_count = sum_counts("claims", where="is_flagged")
    return (
        partial_totals.unionByName(
            saved_filters.select("filter_id"), allowMissingColumns=True
        )
        .groupBy("filter_id")
        .agg(
            claim_count.alias("claim_count"),
            total("amount").alias("total_amount"),
            flagged_count.alias("flagged_count"),
            safe_divide(100 * flagged_count, claim_count).alias("flagged_pct"),
            total("amount", where="is_flagged").alias("flagged_total"),
        )
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Format the `portfolio_kpis` metrics as display strings."""
    flagged_pct_text = when(col("claim_count") == 0, "0%").otherwise(
        percent_text("flagged_pct")
    )
    return kpis.select(
        "filter_id",
        format_count("claim_count").alias("claims_text"),
        rupiah_text("total_amount").alias("total_text"),
        format_count("flagged_count").alias("flagged_text"),
        flagged_pct_text.alias("flagged_pct_text"),
        rupiah_text("flagged_total").alias("flagged_total_text"),
    )


def format_validation(validation: DataFrame) -> DataFrame:
    """Format the `precision_recall` rates as display strings."""
    return validation.select(
        _hit_rate_text("fp").alias("precision_text"),
        _hit_rate_text("fn").alias("recall_text"),
    )


def validation_lines(validation: DataFrame) -> DataFrame:
    """Unpivot the `precision_recall` metrics to four rows: `position`, `item` and `value_text`."""
    formatted_metrics = {
        "True Positive": col("tp").cast("string"),
        "False Positive": col("fp").cast("string"),
        "Precision": _hit_rate_text("fp"),
        "Recall": _hit_rate_text("fn"),
    }
    lines = [
        struct(lit(position).cast("long"), lit(label), text.alias("text"))
        for position, (label, text) in enumerate(formatted_metrics.items(), 1)
    ]
    return validation.select(inline(array(*lines))).toDF(
        "position", "item", "value_text"
    )


def category_summary(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Rank categories by total claim amount per saved filter, with their flagged claim counts."""
    categorised = scored.filter(col("diagnosis_category").isNotNull())
    partial_totals = expand_by_saved_filter(
        _employer_totals(categorised, "diagnosis_category"), saved_filters
    )
    totals = partial_totals.groupBy("filter_id", "diagnosis_category").agg(
        total("amount").alias("total_amount"),
        sum_counts("claims", where="is_flagged").alias("flagged"),
    )
    return materialize_with_row_numbers(
        totals, desc("total_amount"), "diagnosis_category", within=["filter_id"]
    )


def top_providers(
    scored: DataFrame, saved_filters: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` providers by z-score among each saved filter's claims.

    Scores are computed over all claims, and the result may include unflagged providers.
    """
    provider_cols = ("provider_id", "provider_z_score")
    provider_rows = scored.dropna(subset=provider_cols).select(
        *provider_cols, "employer_id", "is_flagged"
    )
    provider_rows = provider_rows.distinct()
    candidates = (
        expand_by_saved_filter(provider_rows, saved_filters)
        .select("filter_id", *provider_cols)
        .distinct()
    )
    top_k = top_k_per_group(
        candidates, k, "filter_id", desc("provider_z_score"), "provider_id"
    )
    return top_k.select("filter_id", "position", *provider_cols)


def reason_summary(scored: DataFrame) -> DataFrame:
    """Summarize rule overlap: claim count and amount per observed combination of flag reasons."""
    return scored.groupBy("flag_reasons", *RULE_FLAGS.values()).agg(
        *count_and_amount_aggs()
    )


def count_and_amount_aggs() -> list[Column]:
    """Return the `claim_count` and `total_amount` aggregate expressions."""
    return [
        count("*").alias("claim_count"),
        total("claim_amount").alias("total_amount"),
    ]


def _employer_totals(scored: DataFrame, *group_cols: str) -> DataFrame:
    return scored.groupBy("employer_id", "is_flagged", *group_cols).agg(
        count("*").alias("claims"), total("claim_amount").alias("amount")
    )


def _hit_rate_text(error_col: str) -> Column:
    """Format a percentage from raw counts, since `100 * rate` can narrowly miss a rounding tie."""
    return percent_text(safe_divide(100 * col("tp"), col("tp") + col(error_col)))
