"""Export flagged claims as CSV, partitioned by employer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimsieve.operators.lookup import with_membership_flag
from claimsieve.operators.numbering import range_sort
from claimsieve.reports.panels import count_and_amount_aggs
from claimsieve.reports.worklist import (
    WORKLIST_COLUMNS,
    flagged_claims,
    worklist_sort_order,
)
from claimsieve.sources.commits import Commit, CommitFolder
from claimsieve.sources.exports import read_csv, write_csv

UNASSIGNED = "unassigned"


def export_worklists(scored: DataFrame, employers: DataFrame, folder: str) -> Commit:
    """Publish `worklists/folder=<employer>` and the `manifest` table, replacing previous exports.

    Claims without a known employer go to `unassigned`. A large employer gets several files, each
    sorted by descending amount. Manifest totals are computed from the written files.
    """
    spark = scored.sparkSession
    flagged = with_membership_flag(
        flagged_claims(scored), employers, "employer_id", "is_known"
    )
    partition_key = when(col("is_known"), col("employer_id")).otherwise(UNASSIGNED)
    worklists = flagged.select(*WORKLIST_COLUMNS, partition_key.alias("folder"))
    employer_names = employers.select(
        col("employer_id").alias("folder"), "employer_name"
    )

    def write_export(path: str) -> None:
        sorted_worklists = range_sort(worklists, "folder", *worklist_sort_order())
        write_csv(sorted_worklists, f"{path}/worklists", partition_by="folder")
        # Spark reads an empty-string partition value back as null.
        written = read_csv(spark, f"{path}/worklists", worklists.schema).fillna(
            "", ["folder"]
        )
        manifest = (
            written.groupBy("folder")
            .agg(*count_and_amount_aggs())
            .join(employer_names, "folder", "left")
        )
        manifest = manifest.select(
            "folder", "employer_name", "claim_count", "total_amount"
        )
        manifest.write.parquet(f"{path}/manifest")

    return CommitFolder(spark, folder).replace(write_export, keep=0)
