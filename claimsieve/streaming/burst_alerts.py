"""Alert on claim bursts, handling late, out-of-order and duplicate claims."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, month, sequence, year
from pyspark.sql.streaming import StreamingQuery

from claimsieve.operators.clustering import (
    NUM_HASH_BUCKETS,
    BUCKET_COLUMN,
    cluster_by_bucket,
    hash_bucket,
    build_bucket_filter,
    with_bucket_field,
)
from claimsieve.operators.lookup import distinct_keys, matching
from claimsieve.rules.frequency import daily_claims, day_range_window
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import run_concurrently, materialize
from claimsieve.streaming.runner import start_foreach_batch

_ALERT_SCHEMA = "patient_id string, first_burst_end date, peak_claims bigint"


def start_burst_alerts(
    claims: DataFrame,
    folder: str,
    *,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains one alert per patient with a burst of distinct claims.

    Visit history is stored in a narrow, append-only table clustered by month and patient. Each
    batch reads only the buckets near its own visits and recounts those windows, so a claim that
    arrives months late can still create or update an alert. Claims are never retracted here, so an
    alert's date can only move earlier and its peak count can only increase.
    """
    spark = claims.sparkSession
    visits = claims.select("claim_id", "patient_id", "visit_date").dropna()
    histories = CommitFolder(spark, f"{folder}/histories")
    alerts = _alert_table(spark, folder)
    window_days = thresholds.window_days
    first_bucket, last_bucket = [
        _slot(date_add("visit_date", days)) for days in (-window_days, window_days)
    ]
    window_buckets = explode(sequence(first_bucket, last_bucket, lit(NUM_HASH_BUCKETS)))

    def upsert_alerts(new_visits: DataFrame, batch_id: int) -> None:
        prior_commits = histories.commits(before=batch_id)
        history = histories.read_all(
            "visits", with_bucket_field(visits.schema), prior_commits
        )
        pruned = history.filter(build_bucket_filter(new_visits, window_buckets)).drop(
            BUCKET_COLUMN
        )
        prior_visits = matching(
            pruned, distinct_keys(new_visits, "patient_id"), "patient_id"
        )
        bursts = materialize(
            _bursts(prior_visits.unionByName(new_visits).distinct(), thresholds)
        )
        existing_alerts = alerts.rows_for(bursts, before=batch_id)
        alerts.upsert(_aggregate_alerts(bursts.unionByName(existing_alerts)), batch_id)

    def process_batch(new_visits: DataFrame, batch_id: int) -> None:
        clustered_visits = cluster_by_bucket(new_visits, _slot(col("visit_date")))
        run_concurrently(
            spark,
            lambda: histories.commit({"visits": clustered_visits}, batch_id),
            lambda: upsert_alerts(new_visits, batch_id),
        )

    return start_foreach_batch(visits, folder, process_batch, every=every)


def read_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alerted patient's first burst end date and peak claim count in a window."""
    return _alert_table(spark, folder).read()


def _alert_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/alerts", _ALERT_SCHEMA, ["patient_id"])


def _slot(day: Column) -> Column:
    return (year(day) * 12 + month(day)).cast("long") * NUM_HASH_BUCKETS + hash_bucket(
        "patient_id"
    )


def _bursts(visits: DataFrame, thresholds: Thresholds) -> DataFrame:
    trailing_window = day_range_window("patient_id", -thresholds.window_days, 0)
    window_counts = daily_claims(visits).select(
        "patient_id",
        col("visit_date").alias("first_burst_end"),
        F.sum("claims").over(trailing_window).alias("peak_claims"),
    )
    return _aggregate_alerts(
        window_counts.filter(col("peak_claims") >= thresholds.min_claims)
    )


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("patient_id").agg(
        F.min("first_burst_end").alias("first_burst_end"),
        F.max("peak_claims").alias("peak_claims"),
    )
