"""Monotonic scorecard: a logistic regression in which each higher signal level adds points."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, exp, get, lit

from claimsieve.functions.measures import safe_divide, sum_counts
from claimsieve.sources.tables import literal_table

_MOST_ITERATIONS = 2_000


@dataclass(frozen=True)
class Scorecard:
    """A fitted, interpretable scorecard model.

    Attributes:
        base_rate: the predicted probability when every signal is at level 0.
        points: per signal, the log-odds contribution of each level, starting at level 0.
    """

    base_rate: float
    points: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_levels: Mapping[str, int],
        label: str,
        l2_penalty: float = 1.0,
    ) -> Scorecard:
        """Fit a boolean `label` on integer signals that range from 0 to their maximum level.

        Points are constrained to be non-decreasing in the level, which keeps the model robust to
        scarce labels and selection bias. `l2_penalty` is expressed in units of one row's loss.

        The regression runs on counts per combination of levels, aggregated in one pass, so its
        cost is independent of the row count and its result is independent of the row order.
        """
        level_indicators = [
            (col(signal) > level).cast("double")
            for signal, max_level in max_levels.items()
            for level in range(max_level)
        ]
        aggregated_df = (
            train_df.groupBy(*max_levels, label)
            .agg(count("*").alias("rows"))
            # At most two rows per combination of levels, regardless of the number of claims.
            .repartition(1)
            .sortWithinPartitions(*max_levels, label)
            .select(
                array_to_vector(array(*level_indicators)).alias("features"),
                col(label).cast("double").alias("label"),
                "rows",
            )
            .persist()
        )
        try:
            positives = sum_counts("rows", where=col("label") == 1)
            row_count, positive_rate = aggregated_df.agg(
                sum_counts("rows"), safe_divide(positives, sum_counts("rows"))
            ).first()
            if positive_rate in (0.0, 1.0):
                return cls(
                    positive_rate,
                    {
                        signal: [0.0] * (max_level + 1)
                        for signal, max_level in max_levels.items()
                    },
                )
            model = LogisticRegression(
                weightCol="rows",
                regParam=l2_penalty / row_count,
                standardization=False,
                lowerBoundsOnCoefficients=Matrices.dense(
                    1, len(level_indicators), [0.0] * len(level_indicators)
                ),
                maxIter=_MOST_ITERATIONS,
            ).fit(aggregated_df)
            if model.summary.totalIterations >= _MOST_ITERATIONS:
                raise ArithmeticError(
                    f"the scorecard did not converge in {_MOST_ITERATIONS} steps"
                )
        finally:
            aggregated_df.unpersist()
        weights = iter(model.coefficients.toArray().tolist())
        points = {
            signal: list(
                itertools.accumulate(itertools.islice(weights, max_level), initial=0.0)
            )
            for signal, max_level in max_levels.items()
        }
        return cls(1 / (1 + math.exp(-model.intercept)), points)

    @classmethod
    def from_table(cls, table: DataFrame) -> Scorecard:
        """Load a model serialized by `to_table`."""
        rows = table.orderBy("signal").collect()
        return cls(rows[0]["base_rate"], {row["signal"]: row["points"] for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per signal."""
        rows = [
            (signal, list(points), self.base_rate)
            for signal, points in self.points.items()
        ]
        return literal_table(spark, rows, "signal", "points", "base_rate")

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the signal columns."""
        odds_ratio = exp(
            sum(get(lit(list(p)), signal) for signal, p in self.points.items())
        )
        return (
            self.base_rate
            * odds_ratio
            / (self.base_rate * odds_ratio + (1 - self.base_rate))
        )
