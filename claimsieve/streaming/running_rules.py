"""Incrementally refit the provider, amount and frequency rules as claims change.

Each rule is fitted from additive aggregates: per provider, per category and amount range, and per
patient and day. Changes arrive as claim deltas, with `sign` 1 for an added claim version and -1
for a retracted one. Deltas update only the aggregates they affect, so no claim is reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from claimsieve.functions.measures import clamp, finite_or_null, is_finite
from claimsieve.operators.lookup import distinct_keys, matching
from claimsieve.operators.quantiles import QUARTILES
from claimsieve.rules.amount import fences, is_outside_fences
from claimsieve.rules.frequency import day_range_window
from claimsieve.rules.provider import score_providers
from claimsieve.rules.scoring import Baseline, FittedRules
from claimsieve.rules.settings import Thresholds
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.upserts import SumTable, UpsertTable
from claimsieve.sources.workspace import run_concurrently, materialize
from claimsieve.streaming.price_tree import PriceTree

_CATEGORY = "diagnosis_category"
_PATIENT = "patient_id"
_PRICE = [_CATEGORY, "claim_amount"]
_VISIT = [_PATIENT, "visit_date"]
_SCHEMAS = {
    "sums": "provider_id string, unit double, claims long, amounts long, units decimal(38, 18)",
    "flagged": "provider_id string, provider_z_score double",
    "fences": "diagnosis_category string, upper_bound double, lower_bound double",
    "visits": "patient_id string, visit_date date, claims long",
    "bursts": "patient_id string, holds boolean",
}


def provider_sums_table(spark: SparkSession, folder: str) -> SumTable:
    """Return the table that accumulates the output of `compute_provider_increments`."""
    return SumTable(spark, folder, _SCHEMAS["sums"], ["provider_id", "unit"], "claims")


def compute_provider_increments(
    deltas: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Convert claim deltas into increments to the per-provider sums.

    Each amount is summed as a decimal multiple of `unit`, a power of two near its magnitude.
    Retracting it therefore leaves no rounding error, however large it is relative to the others.
    """
    amount = finite_or_null("claim_amount")
    sign = col("sign")
    unit = F.pow(2.0, 30 * clamp(floor(log2(F.abs(amount)) / 30), -34, 34))
    return deltas.filter(isnotnull("provider_id")).select(
        *passthrough_columns,
        "provider_id",
        unit.alias("unit"),
        sign.alias("claims"),
        when(isnotnull(amount), sign).otherwise(0).alias("amounts"),
        coalesce(sign * amount / unit, lit(0.0)).cast("decimal(38, 18)").alias("units"),
    )


def stats_from_sums(sums: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the equivalent of `provider_stats` from provider sums or increments."""
    by_unit = sums.groupBy(*group_columns, "provider_id", "unit").agg(
        (F.sum("units").cast("double") * col("unit")).alias("total"),
        F.sum("amounts").alias("amounts"),
    )
    return by_unit.groupBy(*group_columns, "provider_id").agg(
        try_divide(F.sum("total"), F.sum("amounts")).alias("avg_claim_amount"),
        F.sum("amounts").alias("claim_count"),
    )


def refit_fences(
    price_tree: PriceTree, deltas: DataFrame, iqr_multiplier: float, version: int
) -> DataFrame:
    """Apply deltas to the price tree and materialize `category_fences` for affected categories.

    A category with no remaining amounts gets null statistics.
    """
    valid_deltas = deltas.filter(is_finite("claim_amount")).dropna(subset=_CATEGORY)
    price_tree.add(valid_deltas.withColumn("claims", col("sign")), version)
    categories = distinct_keys(valid_deltas, _CATEGORY)
    quartiles = categories.join(
        price_tree.quantiles(categories, QUARTILES, version + 1), _CATEGORY, "left"
    )
    stats = quartiles.withColumnRenamed("value_count", "amount_count")
    return materialize(stats.withColumns(fences(iqr_multiplier)))


class RunningRules:
    """Rule aggregates and fitted tables stored in a folder. Replaying a version is idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, thresholds: Thresholds
    ) -> None:
        def get_table_args(name: str) -> tuple[SparkSession, str, str]:
            return spark, f"{folder}/{name}", _SCHEMAS[name]

        self._spark = spark
        self._thresholds = thresholds
        self._sums = provider_sums_table(spark, f"{folder}/sums")
        self._flagged = CommitFolder(spark, f"{folder}/flagged")
        self._prices = PriceTree(spark, f"{folder}/price_tree")
        self._fences = UpsertTable(
            *get_table_args("fences"), [_CATEGORY], live="upper_bound IS NOT NULL"
        )
        self._visits = SumTable(*get_table_args("visits"), _VISIT, "claims")
        self._bursts = UpsertTable(*get_table_args("bursts"), [_PATIENT], live="holds")

    def update(self, deltas: DataFrame, version: int) -> list[DataFrame]:
        """Refit the rules from materialized claim deltas and return the keys whose flag changed.

        The result is three materialized tables: providers, (category, amount) pairs and patients.
        """
        count_deltas = deltas.withColumn("claims", col("sign"))
        return run_concurrently(
            self._spark,
            lambda: self._update_providers(deltas, version),
            lambda: self._update_fences(deltas, version),
            lambda: self._update_bursts(count_deltas.dropna(subset=_VISIT), version),
        )

    def apply(self, claims: DataFrame, version: int) -> DataFrame:
        """Flag materialized claims using the rules as of `version`, inclusive."""

        def lookup_rows(table: UpsertTable, key: str) -> DataFrame:
            return materialize(
                table.rows_for(claims.select(key).distinct(), version + 1)
            )

        bounds, patients = run_concurrently(
            self._spark,
            lambda: lookup_rows(self._fences, _CATEGORY),
            lambda: lookup_rows(self._bursts, _PATIENT),
        )
        baseline = Baseline(self._flagged_providers(version + 1), bounds)
        rules = FittedRules(
            baseline, patients.select(_PATIENT), self._thresholds.z_threshold
        )
        return rules.apply(claims)

    def _flagged_providers(self, before: int) -> DataFrame:
        latest = self._flagged.commits(before)[-1:]
        return self._flagged.read_all("providers", _SCHEMAS["flagged"], latest)

    def _update_providers(self, deltas: DataFrame, version: int) -> DataFrame:
        self._sums.add(compute_provider_increments(deltas), version)
        stats = stats_from_sums(self._sums.read(version + 1))
        flagged = score_providers(stats, self._thresholds.z_threshold).filter(
            "flagged_provider"
        )
        scores = flagged.select("provider_id", col("z_score").alias("provider_z_score"))
        self._flagged.replace({"providers": scores}, version)
        before = self._flagged_providers(version)
        after = self._flagged_providers(version + 1)
        return _materialize_changed_keys(before, after, "provider_id").drop("holds")

    def _update_fences(self, deltas: DataFrame, version: int) -> DataFrame:
        refitted = refit_fences(
            self._prices, deltas, self._thresholds.iqr_multiplier, version
        )
        after = refitted.select(_CATEGORY, "upper_bound", "lower_bound")
        before = self._fences.read(version).toDF(
            _CATEGORY, "upper_before", "lower_before"
        )
        self._fences.upsert(after, version)
        # A category missing its old or new fences has no claims outside this batch.
        fence_pairs = materialize(
            after.filter(isnotnull("upper_bound")).join(before, _CATEGORY)
        )
        candidates = self._prices.prices_around(
            _fence_shift_ranges(fence_pairs), version + 1
        )
        flag_changed = is_outside_fences("claim_amount") != is_outside_fences(
            "claim_amount", "lower_before", "upper_before"
        )
        return materialize(
            matching(candidates, fence_pairs, _CATEGORY)
            .filter(flag_changed)
            .select(*_PRICE)
        )

    def _update_bursts(self, count_deltas: DataFrame, version: int) -> DataFrame:
        self._visits.add(count_deltas, version)
        if version:
            affected_patients = distinct_keys(count_deltas, _PATIENT)
            visits, before = run_concurrently(
                self._spark,
                lambda: self._visits.rows_for(affected_patients, version + 1),
                lambda: self._bursts.rows_for(affected_patients, version),
            )
        else:
            # The initial version affects every patient, so no key filter is needed.
            visits = self._visits.read(1)
            before = self._bursts.read(0)
        forward_count = F.sum("claims").over(
            day_range_window(_PATIENT, 0, self._thresholds.window_days)
        )
        window_counts = visits.withColumn("ahead", forward_count)
        after = window_counts.filter(col("ahead") >= self._thresholds.min_claims)
        changed_keys = _materialize_changed_keys(before, after, _PATIENT)
        self._bursts.upsert(changed_keys, version)
        return changed_keys.drop("holds")


def _fence_shift_ranges(fence_pairs: DataFrame) -> DataFrame:
    """Return, per category, the `low` to `high` range between a moved fence's old and new value."""
    ranges = [
        struct(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        for endpoints in (
            ("lower_before", "lower_bound"),
            ("upper_before", "upper_bound"),
        )
    ]
    return fence_pairs.select(_CATEGORY, inline(array(*ranges))).filter(
        col("low") < col("high")
    )


def _materialize_changed_keys(
    before: DataFrame, after: DataFrame, key: str
) -> DataFrame:
    """Materialize the symmetric difference of the keys; `holds` is true for keys only in `after`."""
    tagged = before.select(key, lit(False).alias("holds")).union(
        after.select(key, lit(True))
    )
    presence = tagged.groupBy(key).agg(
        F.max("holds").alias("holds"), F.min("holds").alias("is_new")
    )
    return materialize(presence.filter(col("holds") == col("is_new")).drop("is_new"))
