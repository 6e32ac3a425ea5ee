"""The persisted claims table, updated from a change feed of new, amended and voided claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit
from pyspark.sql.types import StructType

from claimsieve.operators.numbering import top_k_per_group
from claimsieve.schema import CLAIM_COLUMNS, CLAIM_SCHEMA, LABEL
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import materialize, scratch_scope, small_tasks

_STORED_SCHEMA = (
    StructType(list(CLAIM_SCHEMA))
    .add("last_change_id", "long")
    .add("last_changed_at", "timestamp_ntz")
    .add("voided", "boolean")
)


class ClaimStore:
    """A versioned store of the current state of every claim.

    The latest change to a claim, ordered by `changed_at` then `change_id`, takes precedence. Voided
    claims are kept as tombstones, so a late-arriving older change cannot restore them. Merges are
    therefore idempotent and independent of arrival order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = UpsertTable(spark, folder, _STORED_SCHEMA, ["claim_id"])

    def initialize(self, claims: DataFrame) -> None:
        """Write the deduplicated claims as version 0, unless the store is already initialized."""
        if self._table.next_version():
            return
        if LABEL not in claims.columns:
            claims = claims.withColumn(LABEL, lit(None).cast("boolean"))
        with scratch_scope(claims.sparkSession), small_tasks(claims):
            initial_claims = deduplicate_claims(
                claims.select(*CLAIM_COLUMNS)
            ).withColumn("voided", lit(False))
            self._table.upsert(initial_claims.to(_STORED_SCHEMA), version=0)

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        output_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert a batch of changes as `version`, which defaults to the next version.

        Reads only the parts of the store that may contain the batch's claims, and writes only the
        changed claims. Returns a changelog of `claim_id`, `output_columns` and `sign`: -1 for the
        pre-image (omitted for new claims) and 1 for the post-image. Voided rows are excluded.
        """
        version = self._table.next_version() if version is None else version
        latest_changes = materialize(
            top_k_per_group(
                changes, 1, "claim_id", desc("changed_at"), desc("change_id")
            )
        )
        required_columns = (
            "claim_id",
            *output_columns,
            LABEL,
            "last_change_id",
            "last_changed_at",
            "voided",
        )
        existing = materialize(
            self._table.rows_for(latest_changes, before=version).select(
                *required_columns
            )
        )
        is_newer = (col("changed_at") > col("last_changed_at")) | (
            (col("changed_at") == col("last_changed_at"))
            & (col("change_id") > col("last_change_id"))
        )
        updates = (
            latest_changes.join(
                existing.drop(*output_columns, "voided"), "claim_id", "left"
            )
            .filter(isnull("last_change_id") | is_newer)
            .select(
                *CLAIM_COLUMNS,
                col("change_id").alias("last_change_id"),
                col("changed_at").alias("last_changed_at"),
                (col("change_type") == "void").alias("voided"),
            )
        )
        self._table.upsert(updates, version)
        replaced = existing.join(updates.select("claim_id"), "claim_id", "left_semi")
        pre_image, post_image = [
            df.filter(~col("voided")).select(
                "claim_id", *output_columns, lit(sign).alias("sign")
            )
            for df, sign in ((replaced, -1), (updates, 1))
        ]
        return pre_image.union(post_image)

    def claims(self, before: int | None = None) -> DataFrame:
        """Return non-voided claims with `last_change_id`, optionally as of before a version."""
        stored = self._table.read(before)
        return stored.filter(~col("voided")).select(*CLAIM_COLUMNS, "last_change_id")
