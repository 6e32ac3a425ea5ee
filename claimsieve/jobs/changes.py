"""Apply the change feed to the claim store and report the resulting flag changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimsieve.functions.text import NO_LABEL
from claimsieve.jobs.screening import refresh_snapshot
from claimsieve.operators.batches import split_by_range
from claimsieve.rules.scoring import fired_rules, score_claims
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import CLAIM_COLUMNS
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    small_tasks,
)


def merge_changes(store: ClaimStore, changes: DataFrame, batches: int = 1) -> None:
    """Merge a backlog of changes in arrival order. A failure loses at most one batch of work."""
    for batch in split_by_range(changes, "change_id", batches):
        with scratch_scope(changes.sparkSession), small_tasks(batch):
            store.merge(batch)


def rescore_after_changes(
    store: ClaimStore,
    changes: DataFrame,
    snapshot_folder: str,
    *,
    since_version: int,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Merge the changes, refresh the scored snapshot, and return the claims whose flags changed.

    Flags are compared against store version `since_version`, so reruns return the same result.
    Changes shift the statistics, so flags can also change on claims where `touched` is false.
    """

    def merge_and_rescore() -> DataFrame:
        merge_changes(store, changes)
        current_claims = materialize(store.claims().select(*CLAIM_COLUMNS))
        return refresh_snapshot(current_claims, snapshot_folder, thresholds).read(
            "scored"
        )

    baseline_claims = store.claims(before=since_version + 1)
    before, after = run_concurrently(
        changes.sparkSession,
        lambda: score_claims(baseline_claims, thresholds),
        merge_and_rescore,
    )
    changed_ids = changes.select("claim_id").distinct().withColumn("touched", lit(True))
    return diff_flags(before, after).join(changed_ids, "claim_id", "left").fillna(False)


def diff_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the claims whose fired rules differ between two scored, deduplicated tables.

    `movement` is `raised`, `cleared` or `altered`. A missing claim is treated as not flagged.
    """

    def select_flagged(scored: DataFrame, rules_col: str) -> DataFrame:
        return scored.filter("is_flagged").select(
            "claim_id", fired_rules().alias(rules_col)
        )

    change_type = (
        when(col("rules_before") == NO_LABEL, "raised")
        .when(col("rules_after") == NO_LABEL, "cleared")
        .otherwise("altered")
    )
    return (
        select_flagged(before, "rules_before")
        .join(select_flagged(after, "rules_after"), "claim_id", "full")
        .fillna(NO_LABEL)
        .filter(col("rules_before") != col("rules_after"))
        .withColumn("movement", change_type)
    )
