"""Give each incoming claim an immediate, final verdict from incrementally updated statistics.

Statistics are updated in steps defined by the change feed, not by micro-batches: a new step starts
with the first change received for each day. A change is scored against all changes from earlier
steps, so a backlog gets the same verdicts in one batch as in many.

The state is keyed: each claim's current bill, running sums per provider, and a price histogram per
category and month. An amended or voided bill is retracted from both aggregates.
"""

import itertools
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log2,
    sequence,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimsieve.functions.measures import clamp, is_finite
from claimsieve.functions.periods import month_start, calendar_months_between
from claimsieve.operators.salting import shuffle_partitions
from claimsieve.operators.standardize import standardize
from claimsieve.rules.amount import fences
from claimsieve.rules.scoring import Baseline
from claimsieve.rules.settings import THRESHOLDS, Columns, Thresholds
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import literal_table, deduplicate_claims
from claimsieve.sources.upserts import SumTable, UpsertTable
from claimsieve.sources.workspace import run_concurrently, materialize, scratch_scope
from claimsieve.streaming.runner import deduplicate_stream, start_foreach_batch
from claimsieve.streaming.running_rules import (
    compute_provider_increments,
    provider_sums_table,
    stats_from_sums,
)
from claimsieve.streaming.scoring import score_incoming_claims

_BILL_COLUMNS = ("provider_id", "diagnosis_category", "claim_amount", "visit_date")
_VERSION_COLUMNS = ("changed_at", "change_id", *_BILL_COLUMNS)
_BIN_KEYS = ["diagnosis_category", "visit_month", "low", "high"]
_PRICE_SCHEMA = (
    "diagnosis_category string, visit_month date, low double, high double, claims long"
)

# Histogram bins per doubling of the price. This keeps the quartile error under 1%.
_BINS_PER_DOUBLING = 128

# Cap the decay at this many half-lives so that a month's weight never underflows to zero.
_MAX_HALF_LIVES = 100


def start_adaptive_scoring(
    changes: DataFrame,
    history: DataFrame,
    folder: str,
    *,
    half_life_months: float = 3.0,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Score each new or amended claim against the history and the feed's earlier days.

    Provider scores cover all current claims. IQR fences track recent prices: a claim's weight
    halves every `half_life_months` after its visit. Verdicts are never revised; read them with
    `read_verdicts`. They are independent of batching as long as batches are in `change_id` order.
    """
    spark = changes.sparkSession
    bill_columns = {
        name: when(col("change_type") != "void", col(name)) for name in _BILL_COLUMNS
    }
    feed = changes.withColumns(bill_columns).select(
        "claim_id", *_VERSION_COLUMNS, "change_type"
    )
    scored = CommitFolder(spark, f"{folder}/scored")
    bills = UpsertTable(
        spark, f"{folder}/bills", feed.drop("change_type").schema, ["claim_id"]
    )
    providers = provider_sums_table(spark, f"{folder}/providers")
    prices = SumTable(spark, f"{folder}/prices", _PRICE_SCHEMA, _BIN_KEYS, "claims")

    def update_state(latest: DataFrame, deltas: DataFrame, version: int) -> None:
        run_concurrently(
            spark,
            lambda: bills.upsert(latest, version),
            lambda: providers.add(compute_provider_increments(deltas), version),
            lambda: prices.add(_price_histogram_deltas(deltas), version),
        )

    def fit_baseline(
        deltas: DataFrame, steps: range, days: list[date], version: int
    ) -> Baseline:
        sums = _provider_sums_by_step(providers.read(version), deltas, steps)
        bins = _expand_by_step(
            prices.read(version), _price_histogram_deltas(deltas, "step"), steps
        )
        as_of_date = get(
            lit(list(itertools.accumulate(days, max))), col("step") - 1
        ).cast("date")
        half_lives = (
            calendar_months_between("visit_month", as_of_date) / half_life_months
        )
        scores, bounds = run_concurrently(
            spark,
            lambda: materialize(_provider_scores(sums)),
            lambda: materialize(_recent_fences(bins, half_lives, thresholds)),
        )
        return Baseline(
            scores, bounds, Columns(provider="provider_at", category="category_at")
        )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prior_commits = scored.commits(before=version)
        known_days = scored.read_all(
            "days", "step int, day date", prior_commits
        ).orderBy("step")
        days = [row["day"] for row in known_days.collect()]
        step_starts = _first_change_per_day(batch, days)
        steps = range(len(days), len(days) + len(step_starts) + 1)
        start_ids = lit(list(step_starts)).cast("array<long>")
        started_steps = F.filter(
            start_ids, lambda start_id: start_id <= col("change_id")
        )
        batch = batch.withColumn("step", steps[0] + size(started_steps))

        # A step's changes are buffered, then applied to the state by the batch that ends the step.
        buffered = scored.read_all(
            f"step-{steps[0]}", batch.schema, prior_commits if step_starts else []
        )
        completed = buffered.unionByName(batch.filter(col("step") < steps[-1]))
        current_bills = bills.rows_for(completed.select("claim_id").distinct(), version)
        transitions = materialize(_version_transitions(completed, current_bills))
        deltas = _signed_bills(transitions)
        latest = transitions.groupBy("claim_id").agg(F.max("after").alias("bill"))
        baseline, _ = run_concurrently(
            spark,
            lambda: fit_baseline(
                deltas, steps, [*days, *step_starts.values()], version
            ),
            lambda: update_state(latest.select("claim_id", "bill.*"), deltas, version),
        )

        claims = batch.filter(col("change_type") != "void").withColumns(
            {
                "provider_at": _step_key("provider_id"),
                "category_at": _step_key("diagnosis_category"),
            }
        )
        tables = {
            "verdicts": score_incoming_claims(claims, baseline, thresholds.z_threshold),
            f"step-{steps[-1]}": batch.filter(col("step") == steps[-1]),
        }
        if step_starts:
            tables["days"] = literal_table(
                spark, zip(steps[1:], step_starts.values()), "step", "day"
            )
        scored.commit(tables, version)

    if not scored.commits():
        with scratch_scope(spark):
            initial_bills = materialize(deduplicate_claims(history, *_BILL_COLUMNS))
            update_state(initial_bills, initial_bills.withColumn("sign", lit(1)), 0)
            scored.commit({}, 0)
    return start_foreach_batch(
        deduplicate_stream(feed), folder, score_batch, every=every
    )


def _first_change_per_day(batch: DataFrame, known_days: list[date]) -> dict[int, date]:
    """Map each new day's first change id to that day, in id order. Collects one row per day."""
    first_changes = (
        batch.groupBy(to_date("changed_at")).agg(F.min("change_id")).collect()
    )
    return dict(
        sorted(
            (change_id, day)
            for day, change_id in first_changes
            if day not in known_days
        )
    )


def _version_transitions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `before` and `after` versions for each claim and step with a newer version."""
    versions = changes.unionByName(
        stored.withColumn("step", lit(-1)), allowMissingColumns=True
    )
    claim_window = Window.partitionBy("claim_id").orderBy("step")
    prior_steps = claim_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        versions.groupBy("claim_id", "step")
        .agg(F.max(struct(*_VERSION_COLUMNS)).alias("after"))
        .withColumn("before", F.max("after").over(prior_steps))
        .filter(
            (col("step") >= 0) & (isnull("before") | (col("after") > col("before")))
        )
    )


def _signed_bills(transitions: DataFrame) -> DataFrame:
    added = transitions.select("step", "after.*", lit(1).alias("sign"))
    return added.union(transitions.select("step", "before.*", lit(-1)))


def _price_histogram_deltas(deltas: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert signed bills to histogram increments. Each bin spans prices from `low` to `high`."""
    amount = col("claim_amount")
    exponent = greatest(floor(log2(F.abs(amount))), lit(-1000))
    bin_width = F.pow(2.0, exponent) / _BINS_PER_DOUBLING
    return (
        deltas.filter(is_finite(amount))
        .select(
            *extra_columns,
            "diagnosis_category",
            month_start("visit_date").alias("visit_month"),
            (floor(amount / bin_width) * bin_width).alias("low"),
            (ceil(amount / bin_width) * bin_width).alias("high"),
            col("sign").alias("claims"),
        )
        .dropna()
    )


def _provider_sums_by_step(
    sums: DataFrame, deltas: DataFrame, steps: range
) -> DataFrame:
    """Return provider sums as of each step. Pre-aggregating by step bounds rows per provider."""
    per_step = compute_provider_increments(deltas, "step").groupBy(
        "step", "provider_id", "unit"
    )
    increments = per_step.agg(
        *[F.sum(name).alias(name) for name in ("claims", "amounts", "units")]
    )
    return _expand_by_step(sums, increments, steps, by="provider_id")


def _expand_by_step(
    sums: DataFrame, increments: DataFrame, steps: range, by: str | None = None
) -> DataFrame:
    """For each step, return the stored sums and the increments from all earlier steps.

    If `by` is given, rows are repartitioned on it before the explode, so grouping by that key does
    not shuffle the exploded rows.
    """
    df = sums.withColumn("step", lit(steps[0] - 1)).unionByName(increments)
    if by:
        df = df.repartition(shuffle_partitions(df), by)
    return df.withColumn("step", explode(sequence(col("step") + 1, lit(steps[-1]))))


def _step_key(key: str) -> Column:
    return struct("step", key)


def _provider_scores(sums: DataFrame) -> DataFrame:
    means = materialize(stats_from_sums(sums, "step"))
    scores = standardize(means, "avg_claim_amount", "provider_z_score", within="step")
    return scores.select(
        _step_key("provider_id").alias("provider_at"), "provider_z_score"
    )


def _recent_fences(
    bins: DataFrame, half_lives: Column, thresholds: Thresholds
) -> DataFrame:
    """Compute IQR fences from recency-weighted quartiles, each rounded outward to its bin edge."""
    weight = col("claims") * F.pow(0.5, clamp(half_lives, 0, _MAX_HALF_LIVES))
    category_window = Window.partitionBy("step", "diagnosis_category")
    running_window = category_window.orderBy("low", "high", "visit_month")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bins.groupBy("step", *_BIN_KEYS)
        .agg(F.sum("claims").alias("claims"))
        .filter(col("claims") > 0)
        .withColumn(
            "share",
            F.sum(weight).over(running_window) / F.sum(weight).over(total_window),
        )
        .groupBy("step", "diagnosis_category")
        .agg(
            F.min(when(col("share") >= 0.25, col("low"))).alias("q1"),
            F.min(when(col("share") >= 0.75, col("high"))).alias("q3"),
        )
        .withColumns(fences(thresholds.iqr_multiplier))
        .select(
            _step_key("diagnosis_category").alias("category_at"),
            "upper_bound",
            "lower_bound",
        )
    )
