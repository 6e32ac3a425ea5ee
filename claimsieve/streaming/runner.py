"""Helpers for reading a feed as a stream and starting the query that consumes it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from claimsieve.schema import TABLE_SCHEMAS
from claimsieve.sources.workspace import materialize, scratch_scope


def read_feed(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of the named table.

    A backlog is processed in micro-batches of about `batch_bytes` bytes.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch in which it first arrives.

    `dropDuplicates` would send all copies of a row to one task. An aggregate merges them before the
    shuffle. Every distinct row stays in the state store, so select the needed columns first.
    """
    # In a stream this is the batch timestamp, which stays the same when the batch is replayed.
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_first = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_first")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_first)
        .filter("_is_first")
        .drop("_is_first")
    )


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    *,
    every: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` for each micro-batch. A restart may replay the last one.

    Each batch is transformed by `prepare` and materialized, so the handler can read it repeatedly
    and Spark knows its size. It is read back in the caller's session, because adaptive query
    execution is disabled in a stateful stream's own session.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(prepare(batch_df), reader=spark), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
