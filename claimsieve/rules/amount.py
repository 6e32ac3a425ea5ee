"""Amount rule: flag claims whose amount is an outlier for their diagnosis category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimsieve.functions.measures import (
    ColumnOrName,
    as_column,
    finite_or_null,
    null_to_false,
)
from claimsieve.operators.quantiles import QUARTILES, exact_quantiles
from claimsieve.rules.rule import Rule, apply_rules, select_canonical_columns
from claimsieve.rules.settings import COLUMNS, THRESHOLDS, Columns
from claimsieve.sources.workspace import materialize


def fences(iqr_multiplier: float = THRESHOLDS.iqr_multiplier) -> dict[str, Column]:
    """Return Tukey's fences, `lower_bound` and `upper_bound`, from the `q1` and `q3` columns."""
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}


def is_outside_fences(
    amount: ColumnOrName,
    lower_bound: ColumnOrName = "lower_bound",
    upper_bound: ColumnOrName = "upper_bound",
) -> Column:
    """Check whether `amount` is strictly outside the fences. False for missing amount or fences."""
    return null_to_false(
        ~finite_or_null(amount).between(as_column(lower_bound), as_column(upper_bound))
    )


def category_quartiles(claims: DataFrame, *, columns: Columns = COLUMNS) -> DataFrame:
    """Compute `amount_count` and exact `q1` and `q3` for each non-null category with amounts."""
    quartiles = exact_quantiles(claims, [columns.category], columns.amount, QUARTILES)
    return quartiles.withColumnRenamed("value_count", "amount_count")


def category_fences(
    claims: DataFrame,
    iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
    *,
    columns: Columns = COLUMNS,
) -> DataFrame:
    """Compute quartiles and fences per non-null category. Both are null if it has no amounts."""
    categories = claims.select(columns.category).dropna().distinct()
    quartiles = categories.join(
        category_quartiles(claims, columns=columns), columns.category, "left"
    )
    return quartiles.fillna({"amount_count": 0}).withColumns(fences(iqr_multiplier))


def fit_fences(
    claims: DataFrame, iqr_multiplier: float, *, columns: Columns = COLUMNS
) -> DataFrame:
    """Materialize the rule's lookup table of upper and lower fences per category."""
    amounts = select_canonical_columns(claims, columns, "category", "amount")
    fitted_fences = category_quartiles(amounts).withColumns(fences(iqr_multiplier))
    category = col(COLUMNS.category).alias(columns.category)
    return materialize(fitted_fences.select(category, "upper_bound", "lower_bound"))


def amount_rule(fitted_fences: DataFrame, columns: Columns = COLUMNS) -> Rule:
    """Build the rule that appends both fitted fences and `flagged_amount`."""
    return Rule(
        fitted_fences,
        columns.category,
        "flagged_amount",
        is_outside_fences(columns.amount),
    )


def flag_amount_outliers(
    claims: DataFrame,
    iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
    *,
    columns: Columns = COLUMNS,
) -> DataFrame:
    """Flag amounts strictly outside their category's fences, whether high or low.

    The fences are fitted on all amounts in the category, including outliers.
    """
    fitted_fences = fit_fences(claims, iqr_multiplier, columns=columns)
    return apply_rules(claims, amount_rule(fitted_fences, columns))
