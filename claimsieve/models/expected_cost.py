"""Predict a claim's expected cost from its diagnosis, patient, date and provider kind."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from claimsieve.functions.measures import clamp, is_positive
from claimsieve.functions.periods import calendar_months_between
from claimsieve.operators.lookup import attach
from claimsieve.operators.quantiles import QUARTILES, exact_quantiles
from claimsieve.schema import AGE_RANGE
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import materialize

# Deviations from the category median are clamped to this many interquartile ranges.
_DEVIATION_LIMIT = 1.0

# Count months from a recent origin, as large feature values reduce the regression's precision.
_MONTH_ZERO = date(2020, 1, 1)


@dataclass(frozen=True)
class CostModel:
    """Log-scale cost model: a per-category median adjusted by a linear regression.

    The regression predicts the deviation from the median in interquartile ranges, so fixed fees
    get no adjustment. Medians and clamped deviations keep fraud from inflating the expected cost.

    Attributes:
        categories: per category, the log amount's `median` and `spread` (IQR), and `claims` count.
        adjustment: the regression on age, month, gender and provider kind.
    """

    categories: DataFrame
    adjustment: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> CostModel:
        """Fit the model. Needs at least one claim with a date, positive amount and `provider_kind`."""
        train_df = _with_features(train_df).withColumn(
            "log_amount", log("claim_amount")
        )
        quantiles = exact_quantiles(
            train_df, ["category_key"], "log_amount", {**QUARTILES, "median": 0.5}
        )
        category_stats = materialize(
            quantiles.select(
                "category_key",
                "median",
                (col("q3") - col("q1")).alias("spread"),
                col("value_count").alias("claims"),
            )
        )
        deviation = try_divide(col("log_amount") - col("median"), "spread")
        clamped = clamp(
            coalesce(deviation, lit(0.0)), -_DEVIATION_LIMIT, _DEVIATION_LIMIT
        )
        aggregated_df = (
            attach(train_df, category_stats, "category_key")
            .groupBy("years_old", "month_number", "gender", "provider_kind")
            .agg(avg(clamped).alias("label"), count("*").alias("weight"))
        )
        stages = [
            FeatureHasher(
                inputCols=["gender", "provider_kind"], outputCol="kinds", numFeatures=64
            ),
            VectorAssembler(
                inputCols=["years_old", "month_number", "kinds"], outputCol="features"
            ),
            LinearRegression(weightCol="weight", regParam=0.01, solver="normal"),
        ]
        return cls(
            category_stats, Pipeline(stages=stages).fit(materialize(aggregated_df))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CostModel:
        """Load the latest model saved in `folder`."""
        commit = CommitFolder(spark, folder).latest()
        return cls(
            commit.read("categories"), PipelineModel.load(f"{commit.path}/adjustment")
        )

    def save(self, folder: str) -> None:
        """Save the category statistics and regression, atomically replacing any previous model."""

        def write(path: str) -> None:
            self.categories.write.parquet(f"{path}/categories")
            self.adjustment.save(f"{path}/adjustment")

        CommitFolder(self.categories.sparkSession, folder).replace(write)

    def predict(self, claims: DataFrame) -> DataFrame:
        """Append `expected_amount`. Unseen categories fall back to the average over all claims."""
        global_avg = self.categories.agg(
            F.sum(col("median") * col("claims")) / F.sum("claims")
        )
        features = attach(_with_features(claims), self.categories, "category_key")
        offset = clamp("prediction", -_DEVIATION_LIMIT, _DEVIATION_LIMIT) * col(
            "spread"
        )
        expected = exp(coalesce(col("median") + offset, global_avg.scalar()))
        predictions = self.adjustment.transform(features)
        return predictions.select(*claims.columns, expected.alias("expected_amount"))


def compare_with_expected_cost(
    claims: DataFrame, providers: DataFrame, train_before: date, folder: str
) -> DataFrame:
    """Train on visits before `train_before` and compute `cost_ratio` for the remaining claims.

    The model is saved to `folder` and reloaded for scoring. Without training data,
    `expected_amount` and `cost_ratio` are null.
    """
    valid_claims = claims.filter(isnotnull("visit_date") & is_positive("claim_amount"))
    input_cols = (
        "provider_kind",
        "diagnosis_category",
        "age",
        "gender",
        "visit_date",
        "claim_amount",
    )
    provider_kinds = providers.select("provider_id", "provider_kind")
    distinct_claims = materialize(
        deduplicate_claims(
            attach(valid_claims, provider_kinds, "provider_id"), *input_cols
        )
    )
    train_df = distinct_claims.filter(col("visit_date") < train_before)
    holdout_df = distinct_claims.filter(col("visit_date") >= train_before)
    if train_df.isEmpty():
        holdout_df = holdout_df.withColumn("expected_amount", lit(None).cast("double"))
    else:
        CostModel.fit(train_df).save(folder)
        holdout_df = CostModel.load(claims.sparkSession, folder).predict(holdout_df)
    cost_ratio = try_divide("claim_amount", "expected_amount")
    amounts = holdout_df.select("claim_id", "claim_amount", "expected_amount")
    return amounts.withColumn("cost_ratio", cost_ratio)


def _with_features(claims: DataFrame) -> DataFrame:
    age = col("age")
    features: dict[str, Column] = {
        # Claims with a null category are grouped under their own key.
        "category_key": coalesce(concat(lit("="), "diagnosis_category"), lit("none")),
        "years_old": when(age.between(*AGE_RANGE), age).otherwise(sum(AGE_RANGE) // 2),
        "month_number": calendar_months_between(lit(_MONTH_ZERO), "visit_date"),
    }
    return claims.withColumns(features)
