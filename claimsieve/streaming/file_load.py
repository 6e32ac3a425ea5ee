"""Ingest delivered claim files incrementally, loading each file once and deduplicating claims."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    split,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimsieve.functions.measures import total
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.schema import CLAIM_SCHEMA
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.deliveries import (
    filter_accepted,
    is_accepted,
    parse_lines,
    read_lines,
    filter_rejected,
)
from claimsieve.sources.folders import Folder
from claimsieve.sources.inbox import list_delivered_files
from claimsieve.sources.workspace import materialize, new_shared_path, scratch_scope
from claimsieve.streaming.runner import start_foreach_batch

_LINE_ORDER = ("file_name", "split_start", "line_order")
_LOADED_SCHEMA = StructType(list(CLAIM_SCHEMA)).add("file_name", "string")
_LEDGER_SCHEMA = (
    "file_name string, accepted_lines bigint, rejected_lines bigint, "
    "stored_claims bigint, stored_amount double"
)


def load_new_files(
    spark: SparkSession,
    inbox: str,
    folder: str,
    *,
    load_bytes: int = 16 * 2**30,
    load_files: int = 10_000,
) -> None:
    """Load the files in `inbox` that are not in the ledger, regardless of name or size.

    Claims are deduplicated by keeping the first accepted line, ordered by load, file name and line
    position. A file redelivered under another name therefore adds no claims. A backlog is processed
    in file name order, in batches of up to `load_files` files and about `load_bytes` bytes.
    Each batch commits its claims, rejected lines and ledger rows atomically. Pending files are
    found with an anti-join against the ledger, and their names are collected one batch at a time.
    """
    loads = CommitFolder(spark, f"{folder}/loads")
    inbox_files = _name_table(spark, list_delivered_files(spark, inbox))
    pending_files = inbox_files.join(
        read_ledger(spark, folder), "file_name", "left_anti"
    )
    for file_names in _batch_pending_files(
        pending_files, inbox, load_bytes, load_files
    ):
        with scratch_scope(spark):
            loads.commit(
                _load_batch(
                    spark, inbox, file_names, loads.read_all("claims", _LOADED_SCHEMA)
                )
            )


def start_file_load(
    spark: SparkSession, inbox: str, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Run `load_new_files` once, or at every trigger, like the other streams.

    The ledger tracks loaded files, so the rate stream only provides triggers. Spark's file source
    would skip files whose names start with `_` or `.`.
    """
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    scratch_path = new_shared_path(spark, "clock")
    return start_foreach_batch(
        trigger_stream,
        scratch_path,
        lambda *_: load_new_files(spark, inbox, folder),
        every=every,
    )


def read_loaded_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return all loaded claims with their source `file_name`."""
    return CommitFolder(spark, f"{folder}/loads").read_all("claims", _LOADED_SCHEMA)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted and rejected line counts, claims added and amount added per loaded file."""
    return CommitFolder(spark, f"{folder}/loads").read_all("ledger", _LEDGER_SCHEMA)


def _name_table(spark: SparkSession, file_names: list[str]) -> DataFrame:
    file_name = explode(array_remove(split(lit("/".join(file_names)), "/"), ""))
    return spark.range(1, numPartitions=1).select(file_name.alias("file_name"))


def _batch_pending_files(
    pending_files: DataFrame, inbox: str, max_bytes: int, max_files: int
) -> Iterator[list[str]]:
    """Yield batches of pending file names in sorted order, skipping subfolders."""
    cursor = ""
    while (
        rows := pending_files.filter(col("file_name") > cursor)
        .orderBy("file_name")
        .take(max_files)
    ):
        file_names, total_bytes = [], 0
        for (cursor,) in rows:
            entry = Folder(pending_files.sparkSession, f"{inbox}/{cursor}")
            if entry.is_file():
                file_names.append(cursor)
                total_bytes += entry.size()
            if total_bytes >= max_bytes:
                break
        if file_names:
            yield file_names


def _load_batch(
    spark: SparkSession, inbox: str, file_names: list[str], existing_claims: DataFrame
) -> dict[str, DataFrame]:
    line_order = monotonically_increasing_id()
    lines = read_lines(spark, inbox, file_names).withColumn("line_order", line_order)
    parsed = materialize(parse_lines(lines))
    deduplicated = top_k_per_group(filter_accepted(parsed), 1, "claim_id", *_LINE_ORDER)
    incoming = materialize(deduplicated.select(*_LOADED_SCHEMA.names))
    # With existing claims on the left, Spark can broadcast a small delivery and avoid a shuffle.
    duplicate_ids = existing_claims.select("claim_id").join(
        incoming, "claim_id", "left_semi"
    )
    new_claims = incoming.join(materialize(duplicate_ids), "claim_id", "left_anti")
    files = _name_table(spark, file_names)
    return {
        "claims": new_claims,
        "rejects": filter_rejected(parsed).drop("line_order"),
        "ledger": files.join(
            _build_ledger_rows(parsed, new_claims), "file_name", "left"
        ).fillna(0),
    }


def _build_ledger_rows(parsed: DataFrame, claims: DataFrame) -> DataFrame:
    line_counts = parsed.groupBy("file_name").agg(
        count_if(is_accepted()).alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
    )
    claim_totals = claims.groupBy("file_name").agg(
        count("*").alias("stored_claims"), total("claim_amount").alias("stored_amount")
    )
    return line_counts.join(claim_totals, "file_name", "left")
