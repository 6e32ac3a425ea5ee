"""Incrementally maintain results over the current claims as they are amended and voided.

Each job keeps a `ClaimStore` in its folder. Version 0 is the initial snapshot, so batch `n` of the
change feed writes version `n + 1`. Each batch reads the claims it changes and updates running
counts.
"""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimsieve.operators.lookup import attach_all
from claimsieve.reports.worklist import LISTED_COLUMNS
from claimsieve.rules.provider import score_providers
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import CLAIM_SCHEMA
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import materialize, scratch_scope, small_tasks
from claimsieve.streaming.price_tree import PriceTree
from claimsieve.streaming.runner import start_foreach_batch
from claimsieve.streaming.running_rules import (
    RunningRules,
    compute_provider_increments,
    provider_sums_table,
    refit_fences,
    stats_from_sums,
)

_FENCE_SCHEMA = (
    "diagnosis_category string, amount_count bigint, q1 double, q3 double, lower_bound double, "
    "upper_bound double"
)

# Above this many changed keys, skip the IN-list pushdown and let the join do the filtering.
_MAX_IN_LIST_SIZE = 1_000


def start_provider_scores(
    changes: DataFrame,
    initial_claims: DataFrame,
    folder: str,
    *,
    z_threshold: float = THRESHOLDS.z_threshold,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each provider's mean amount and z-score from exact running sums."""
    spark = changes.sparkSession
    store = ClaimStore(spark, f"{folder}/claims")
    sums = provider_sums_table(spark, f"{folder}/sums")
    sink = CommitFolder(spark, f"{folder}/providers")

    def publish(deltas: DataFrame, version: int) -> None:
        sums.add(compute_provider_increments(deltas), version)
        stats = stats_from_sums(sums.read(version + 1))
        sink.replace({"scores": score_providers(stats, z_threshold)}, version)

    if not sink.commits():
        _initialize_state(store, initial_claims, publish)
    return _start_change_stream(
        store, changes, ["provider_id", "claim_amount"], publish, folder, every
    )


def read_provider_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean amount, claim count, z-score and flag per provider with current claims."""
    return CommitFolder(spark, f"{folder}/providers").latest().read("scores")


def start_category_fences(
    changes: DataFrame,
    initial_claims: DataFrame,
    folder: str,
    *,
    iqr_multiplier: float = THRESHOLDS.iqr_multiplier,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each category's exact quartiles and IQR fences without rescanning its prices."""
    spark = changes.sparkSession
    store = ClaimStore(spark, f"{folder}/claims")
    price_tree = PriceTree(spark, f"{folder}/price_tree")
    sink = _fence_table(spark, folder)

    def publish(deltas: DataFrame, version: int) -> None:
        sink.upsert(refit_fences(price_tree, deltas, iqr_multiplier, version), version)

    if not sink.next_version():
        _initialize_state(store, initial_claims, publish)
    return _start_change_stream(
        store, changes, ["diagnosis_category", "claim_amount"], publish, folder, every
    )


def read_category_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount count, quartiles and IQR fences per category with current amounts."""
    return _fence_table(spark, folder).read()


def start_worklist(
    changes: DataFrame,
    initial_claims: DataFrame,
    folder: str,
    *,
    thresholds: Thresholds = THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the worklist of flagged claims.

    Each batch rescores and upserts the claims it changed, plus those whose provider, amount or
    patient crossed a threshold as a result. The store is scanned only when such a crossing occurs.
    """
    spark = changes.sparkSession
    store = ClaimStore(spark, f"{folder}/claims")
    rules = RunningRules(spark, f"{folder}/rules", thresholds)
    worklist = _worklist_table(spark, folder)

    def publish(deltas: DataFrame, version: int) -> None:
        changed_keys = rules.update(deltas, version)
        affected = deltas.filter(col("sign") > 0).select(*LISTED_COLUMNS)
        voided = deltas.filter(col("sign") < 0).join(affected, "claim_id", "left_anti")
        if version and (
            changed_keys := [keys for keys in changed_keys if not keys.isEmpty()]
        ):
            indirectly_affected = _filter_by_any_keys(
                store.claims(version + 1), changed_keys
            ).select(*LISTED_COLUMNS)
            affected = materialize(affected.union(indirectly_affected).distinct())
        reasons = when(col("is_flagged"), col("flag_reasons")).alias("flag_reasons")
        rescored = rules.apply(affected, version).select(*LISTED_COLUMNS, reasons)
        worklist.upsert(rescored.unionByName(voided.select("claim_id"), True), version)

    if not worklist.next_version():
        _initialize_state(store, initial_claims, publish)
    return _start_change_stream(
        store, changes, LISTED_COLUMNS[1:], publish, folder, every
    )


def read_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currently flagged claims with their latest values and flag reasons."""
    return _worklist_table(spark, folder).read()


def _fence_table(spark: SparkSession, folder: str) -> UpsertTable:
    key_columns = ["diagnosis_category"]
    has_amounts = "amount_count IS NOT NULL"
    return UpsertTable(
        spark, f"{folder}/fences", _FENCE_SCHEMA, key_columns, live=has_amounts
    )


def _worklist_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = StructType([CLAIM_SCHEMA[name] for name in LISTED_COLUMNS])
    schema.add("flag_reasons", "string")
    is_flagged = "flag_reasons IS NOT NULL"
    return UpsertTable(
        spark, f"{folder}/worklist", schema, ["claim_id"], live=is_flagged
    )


def _initialize_state(
    store: ClaimStore, claims: DataFrame, publish: Callable[[DataFrame, int], None]
) -> None:
    with scratch_scope(claims.sparkSession):
        store.initialize(claims)
        snapshot = store.claims(before=1)
        with small_tasks(snapshot):
            publish(snapshot.withColumn("sign", lit(1)), 0)


def _start_change_stream(
    store: ClaimStore,
    changes: DataFrame,
    columns: Sequence[str],
    publish: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with small_tasks(batch_df):
            publish(
                materialize(store.merge(batch_df, batch_id + 1, columns)), batch_id + 1
            )

    return start_foreach_batch(changes, folder, process_batch, every=every)


def _filter_by_any_keys(claims: DataFrame, key_tables: list[DataFrame]) -> DataFrame:
    """Return the claims that match any materialized key table on all of that table's columns."""
    candidates = claims.filter(
        functools.reduce(operator.or_, map(_scan_filter, key_tables))
    )
    match_columns = [f"_in_{index}" for index in range(len(key_tables))]
    lookups = [
        (t.withColumn(name, lit(True)), t.columns)
        for t, name in zip(key_tables, match_columns)
    ]
    return attach_all(candidates, *lookups).filter(coalesce(*match_columns))


def _scan_filter(keys: DataFrame) -> Column:
    """Build a prefilter that accepts every key. Small key sets let Parquet skip row groups."""
    key_rows = keys.take(_MAX_IN_LIST_SIZE + 1)
    if len(key_rows) > _MAX_IN_LIST_SIZE:
        return lit(True)
    predicates = [
        col(name).isin(list(set(values)))
        for name, values in zip(keys.columns, zip(*key_rows))
    ]
    return functools.reduce(operator.and_, predicates)
