"""Join streaming audit verdicts to their claims, regardless of which arrives first.

A stream-stream join without a watermark would keep every claim in the state store indefinitely, and
could not handle skew from a claim with very many audits. Instead, claims are appended to a narrow
table. Audits, which are few, are looked up against it and stay in a pending table until their claim
arrives. Both tables are clustered by claim, so a batch reads only the buckets of its own claims.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnotnull, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from claimsieve.operators.clustering import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    build_bucket_filter,
    serial_bucket,
    with_bucket_field,
)
from claimsieve.operators.lookup import attach, distinct_keys, matching
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import run_concurrently, materialize
from claimsieve.streaming.runner import start_foreach_batch

_MATCH_SCHEMA = (
    "audit_id bigint, claim_id string, provider_id string, claim_amount double, verdict string, "
    "days_to_audit int"
)
_AUDIT_SCHEMA = (
    "audit_id bigint, claim_id string, verdict string, day date, is_waiting boolean"
)


def start_audit_matching(
    claims: DataFrame,
    audits: DataFrame,
    folder: str,
    *,
    within_days: int = 90,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row for each audit dated 0 to `within_days` days after its claim's report date.

    An audit stops being pending as soon as its claim is found, even if it is outside that range.
    """
    spark = claims.sparkSession
    batches = CommitFolder(spark, f"{folder}/batches")
    pending = _pending_audits_table(spark, folder)
    claims = claims.select("claim_id", "provider_id", "claim_amount", "report_date")
    audits = audits.select(
        "audit_id", "claim_id", "verdict", to_date("audited_at").alias("day")
    )
    bucket = serial_bucket("claim_id")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        new_claims = batch.filter(isnull("audit_id")).select(*claims.columns)
        new_audits = batch.filter(isnotnull("audit_id")).select(*audits.columns)
        resolved = pending.rows_for(
            new_claims.select("claim_id").distinct(), before=batch_id
        )
        open_audits = materialize(
            resolved.union(new_audits.withColumn("is_waiting", lit(False)))
        )

        stored_claims = batches.read_all(
            "claims", with_bucket_field(claims.schema), batches.commits(batch_id)
        )
        candidates = new_claims.union(
            stored_claims.filter(build_bucket_filter(new_audits, bucket)).drop(
                BUCKET_COLUMN
            )
        )
        audited = matching(
            candidates, distinct_keys(open_audits, "claim_id"), "claim_id"
        ).distinct()
        joined = attach(
            open_audits, materialize(audited.withColumn("found", lit(1))), "claim_id"
        )

        days_to_audit = datediff("day", "report_date").alias("days_to_audit")
        matches = joined.filter(days_to_audit.between(0, within_days)).select(
            "audit_id",
            "claim_id",
            "provider_id",
            "claim_amount",
            "verdict",
            days_to_audit,
        )
        updates = joined.filter(col("is_waiting") != isnull("found"))
        updates = updates.select(*audits.columns, isnull("found").alias("is_waiting"))
        tables = {"claims": cluster_by_bucket(new_claims, bucket), "matches": matches}
        run_concurrently(
            spark,
            lambda: batches.commit(tables, batch_id),
            lambda: pending.upsert(updates, batch_id),
        )

    combined = claims.unionByName(audits, allowMissingColumns=True)
    return start_foreach_batch(combined, folder, match_batch, every=every)


def read_waiting_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending audits, whose claims have not arrived yet."""
    return _pending_audits_table(spark, folder).read().drop("is_waiting")


def read_audit_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches so far, one row per audit."""
    return CommitFolder(spark, f"{folder}/batches").read_all("matches", _MATCH_SCHEMA)


def _pending_audits_table(spark: SparkSession, folder: str) -> UpsertTable:
    keys = ["claim_id", "audit_id"]
    return UpsertTable(
        spark, f"{folder}/waiting", _AUDIT_SCHEMA, keys, live="is_waiting"
    )
