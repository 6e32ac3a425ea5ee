"""Monitor the change feed: change counts and amounts per employer over sliding windows of days."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, window
from pyspark.sql.streaming import StreamingQuery

from claimsieve.functions.measures import total
from claimsieve.sources.upserts import SumTable
from claimsieve.streaming.runner import deduplicate_stream, start_foreach_batch

_WINDOW_KEYS = ("window_start", "employer_id")
_WINDOW_SCHEMA = (
    "window_start date, employer_id string, change_count bigint, new_count bigint, "
    "void_count bigint, new_amount double"
)


def start_intake_windows(
    changes: DataFrame, folder: str, *, window_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain metrics over deduplicated changes in sliding windows that start each midnight.

    Late changes update their windows regardless of age, and only updated windows are written.
    """
    windows = _window_table(changes.sparkSession, folder)
    deduplicated = deduplicate_stream(
        changes.select(
            "change_id", "changed_at", "change_type", "employer_id", "claim_amount"
        )
    )
    prepare = functools.partial(_aggregate_window_metrics, window_days=window_days)
    return start_foreach_batch(
        deduplicated, folder, windows.add, every=every, prepare=prepare
    )


def read_intake_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return change, new-claim and void counts and the new-claim amount per window and employer.

    Changes with a null employer form their own group.
    """
    return _window_table(spark, folder).read()


def _window_table(spark: SparkSession, folder: str) -> SumTable:
    return SumTable(
        spark, f"{folder}/windows", _WINDOW_SCHEMA, _WINDOW_KEYS, "change_count"
    )


def _aggregate_window_metrics(changes: DataFrame, window_days: int) -> DataFrame:
    is_new = col("change_type") == "new"
    return (
        changes.groupBy(
            window("changed_at", f"{window_days} days", "1 day"), "employer_id"
        )
        .agg(
            count("*").alias("change_count"),
            count_if(is_new).alias("new_count"),
            count_if(col("change_type") == "void").alias("void_count"),
            total("claim_amount", where=is_new).alias("new_amount"),
        )
        .withColumn("window", to_date("window.start"))
        .withColumnRenamed("window", "window_start")
    )
