"""Patient visit history analysis, used to explain frequency flags.

As in the frequency rule, hot keys are pre-aggregated by day before window functions are applied.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from claimsieve.functions.measures import finite_or_null, total
from claimsieve.operators.lookup import Lookup, attach_all, matching
from claimsieve.operators.salting import HotKeys
from claimsieve.rules.frequency import daily_claims, day_range_window
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import (
    run_concurrently,
    materialize,
    small_tasks,
    estimate_task_count,
)


def burst_claims(claims: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return the claims that belong to a burst, each with its `episode_start`.

    A burst spans from its first visit to its last. Overlapping bursts merge into one episode.
    """
    day = col("visit_date")
    forward_window = day_range_window("patient_id", 0, thresholds.window_days)
    cumulative_window = forward_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    is_burst_start = F.sum("claims").over(forward_window) >= thresholds.min_claims
    continues_episode = coalesce(
        day <= F.max("burst_end").over(preceding_window), lit(False)
    )
    burst_days = (
        daily_claims(claims)
        .withColumn("burst_end", when(is_burst_start, F.max(day).over(forward_window)))
        .withColumn("continues", continues_episode)
        .filter(col("continues") | isnotnull("burst_end"))
        .withColumn(
            "episode_start", F.max(when(~col("continues"), day)).over(cumulative_window)
        )
        .select("patient_id", "visit_date", "episode_start")
    )
    return matching(claims, materialize(burst_days), "patient_id", "visit_date")


def burst_episodes(claims: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return each episode's start and end dates, claim count, provider count and total amount."""
    return (
        burst_claims(claims, thresholds)
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("visit_date").alias("episode_end"),
            count("*").alias("claim_count"),
            count_distinct("provider_id").alias("provider_count"),
            total("claim_amount").alias("total_amount"),
        )
    )


def detect_doctor_shopping(
    claims: DataFrame, window_days: int = 30, min_providers: int = 4
) -> DataFrame:
    """Return the patients who saw at least `min_providers` distinct providers within one window.

    Reports the peak provider count over windows that start on a visit date, the start of the
    earliest peak window, and the number of distinct claims in that window.

    A sweep line avoids collecting provider sets. A provider counts in every window that starts
    between `window_days` before a visit and the visit itself, so it emits +1 on the first of those
    days and -1 after the last. A running sum per patient then gives each window's distinct count.
    """
    valid_claims = claims.dropna(subset=["patient_id", "provider_id", "visit_date"])
    # Any qualifying window is also a burst, so prefilter to that small subset of the claims.
    candidates = burst_claims(
        valid_claims, Thresholds(window_days=window_days, min_claims=min_providers)
    )
    visits = (
        deduplicate_claims(candidates, "patient_id", "provider_id", "visit_date")
        .groupBy("patient_id", "provider_id", "visit_date")
        .agg(count("*").alias("claims"))
    )

    def make_event(day: Column, provider_delta: int, claim_count: Column) -> Column:
        return struct(
            day.alias("visit_date"),
            lit(provider_delta).alias("change"),
            claim_count.alias("claims"),
        )

    patient_provider_window = Window.partitionBy("patient_id", "provider_id").orderBy(
        "visit_date"
    )
    # Skip windows that contain the previous visit to this provider, to avoid double counting.
    first_window_start = greatest(
        date_sub("visit_date", window_days),
        date_add(lag("visit_date").over(patient_provider_window), 1),
    )
    events = array(
        make_event(col("counts_from"), 1, lit(0)),
        make_event(col("visit_date"), 0, col("claims")),
        make_event(date_add("visit_date", 1), -1, lit(0)),
    )
    forward_window = day_range_window("patient_id", 0, window_days)
    cumulative_window = forward_window.rowsBetween(Window.unboundedPreceding, 0)
    peak_sort_key = struct("peak_providers", -unix_date("visit_date"))
    return (
        visits.withColumn("counts_from", first_window_start)
        .select("patient_id", inline(events))
        .groupBy("patient_id", "visit_date")
        .agg(F.sum("change").alias("change"), F.sum("claims").alias("claims"))
        .withColumn("peak_providers", F.sum("change").over(cumulative_window))
        .withColumn("window_claims", F.sum("claims").over(forward_window))
        .filter((col("claims") > 0) & (col("peak_providers") >= min_providers))
        .groupBy("patient_id")
        .agg(
            F.max("peak_providers").alias("peak_providers"),
            max_by("visit_date", peak_sort_key).alias("window_start"),
            max_by("window_claims", peak_sort_key).alias("window_claims"),
        )
    )


def claim_velocity(claims: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute trailing claim counts and amounts for each distinct claim's patient and provider.

    The window includes the claim's own day. `days_since_previous` is the number of days since the
    patient's previous visit date, even if that date falls outside the window.

    Claims are shuffled once by patient and once by provider. To avoid skew, hot keys are
    pre-aggregated by day and their metrics are joined back to the claims.
    """
    spark = claims.sparkSession
    parties = ("patient", "provider")
    deduplicated = deduplicate_claims(
        claims, "patient_id", "provider_id", "visit_date", "claim_amount"
    )
    day = unix_date("visit_date").alias("day")
    amount = coalesce(finite_or_null("claim_amount"), lit(0.0)).alias("amount")
    visits = materialize(
        deduplicated.select("claim_id", "patient_id", "provider_id", day, amount)
    )
    with small_tasks(visits):
        hot_key_lookups = run_concurrently(
            spark,
            *[
                functools.partial(_build_hot_key_lookup, visits, party, window_days)
                for party in parties
            ],
        )
    enriched = attach_all(visits, *filter(None, hot_key_lookups))
    num_partitions = max(
        estimate_task_count(visits), spark.sparkContext.defaultParallelism
    )
    for party in reversed(parties):
        enriched = _with_velocity_columns(enriched, party, window_days, num_partitions)
    patient_columns = ("patient_claims", "patient_amount", "days_since_previous")
    return enriched.select(
        "claim_id", *patient_columns, "provider_claims", "provider_amount"
    )


def _velocity_columns(
    party: str, claims: Column, window_days: int, *extra_keys: str
) -> dict[str, Column]:
    """Return a party's velocity expressions by column name. `claims` is each row's claim count."""
    party_window = Window.partitionBy(f"{party}_id", *extra_keys).orderBy("day")
    trailing_window = party_window.rangeBetween(-window_days, 0)
    metrics = {
        f"{party}_claims": F.sum(claims).over(trailing_window),
        f"{party}_amount": F.sum("amount").over(trailing_window),
    }
    if party == "patient":
        previous_day = F.max("day").over(
            party_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        metrics["days_since_previous"] = col("day") - previous_day
    return metrics


def _build_hot_key_lookup(
    claims: DataFrame, party: str, window_days: int
) -> Lookup | None:
    """Return daily velocity metrics for hot patient or provider keys, or None if there are none."""
    keys = [f"{party}_id", "day"]
    if not (hot_keys := HotKeys.find(claims, xxhash64(keys[0]))):
        return None
    aggregates = count("*").alias("claims"), F.sum("amount").alias("amount")
    daily_totals = (
        hot_keys.rows_of(claims).dropna(subset=keys).groupBy(*keys).agg(*aggregates)
    )
    metrics = _velocity_columns(party, col("claims"), window_days)
    return materialize(daily_totals.withColumns(metrics).select(*keys, *metrics)), keys


def _with_velocity_columns(
    claims: DataFrame, party: str, window_days: int, num_partitions: int
) -> DataFrame:
    """Add a party's velocity metrics to the claims not covered by `_build_hot_key_lookup`."""
    key = f"{party}_id"
    has_lookup = f"{party}_claims" in claims.columns
    needs_metrics = isnotnull(key) & isnotnull("day")
    if has_lookup:
        needs_metrics &= isnull(f"{party}_claims")
    # The other claims do not need to be co-located by key, so salt them to avoid skew.
    salt = when(~needs_metrics, F.hash("claim_id", "day"))
    salted = claims.withColumn("scatter", salt).repartition(
        num_partitions, key, "scatter"
    )
    metrics = _velocity_columns(party, lit(1), window_days, "scatter")
    return salted.withColumns(
        {
            name: when(needs_metrics, metric).otherwise(
                col(name) if has_lookup else None
            )
            for name, metric in metrics.items()
        }
    )
