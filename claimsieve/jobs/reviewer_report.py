"""Reviewer report: each saved filter's worklist and the validation metrics, formatted as text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsieve.evaluation.accuracy import precision_recall
from claimsieve.reports.panels import validation_lines
from claimsieve.reports.worklist import filtered_worklists
from claimsieve.schema import LABEL
from claimsieve.sources.commits import Commit, CommitFolder
from claimsieve.sources.workspace import scratch_scope, small_tasks


def publish_reviewer_report(
    scored: DataFrame, saved_filters: DataFrame, folder: str
) -> Commit:
    """Publish `worklist` and `validation` from a stored snapshot without rescoring.

    Worklists are not truncated, and their files are sorted by filter and position. Validation
    covers all claims regardless of filter; its metrics are zero if the claims are unlabelled.
    """
    spark = scored.sparkSession
    if LABEL not in scored.columns:
        scored = scored.withColumn(LABEL, lit(None).cast("boolean"))
    with scratch_scope(spark), small_tasks(scored):
        worklist = filtered_worklists(scored, saved_filters)
        validation = validation_lines(precision_recall(scored))
        return CommitFolder(spark, folder).replace(
            {"worklist": worklist, "validation": validation}
        )


def report_lines(report: Commit) -> DataFrame:
    """Union both stored panels into one table, with an `item` and its `value_text` per row."""
    worklist = report.read("worklist").select(
        lit("worklist").alias("panel"),
        "filter_id",
        "position",
        col("claim_id").alias("item"),
        col("amount_text").alias("value_text"),
        "flag_reasons",
    )
    validation = report.read("validation").withColumn("panel", lit("validation"))
    return worklist.unionByName(validation, allowMissingColumns=True)
