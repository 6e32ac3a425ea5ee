"""Score claims and store the result as a snapshot shared by all reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsieve.rules.frequency import fit_burst_patients
from claimsieve.rules.scoring import Baseline, FittedRules, score_claims
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import CLAIM_COLUMNS
from claimsieve.sources.commits import Commit, CommitFolder, Partitioned
from claimsieve.sources.deliveries import (
    filter_accepted,
    parse_lines,
    read_lines,
    filter_rejected,
)
from claimsieve.sources.headers import (
    select_malformed_records,
    read_by_header,
    select_valid_claims,
)
from claimsieve.sources.workspace import (
    run_concurrently,
    materialize,
    repartition_across_cores,
    scratch_scope,
    small_splits,
    small_tasks,
)


def refresh_snapshot(
    claims: DataFrame, folder: str, thresholds: Thresholds = THRESHOLDS
) -> Commit:
    """Score all claims and publish them as the `scored` table, replacing the previous snapshot.

    Readers see the previous snapshot until the new one is committed. Input with too few splits to
    use all cores is repartitioned first, because sorting and encoding dominate the runtime.
    """
    spark = claims.sparkSession
    with scratch_scope(spark), small_tasks(claims):
        scored = FittedRules.fit(claims, thresholds).apply(
            repartition_across_cores(claims)
        )
        return CommitFolder(spark, folder).replace(
            {"scored": partition_snapshot(scored)}
        )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scored claims from the latest commit in `folder`."""
    return CommitFolder(spark, folder).latest().read("scored")


def screen_deliveries(
    spark: SparkSession, inbox: str, folder: str, thresholds: Thresholds = THRESHOLDS
) -> Commit:
    """Screen a folder of fixed-schema CSV files end to end; see `parse_lines`.

    Accepted lines from all files are scored together and published as the `scored` snapshot.
    Rejected lines go to `rejects` with their source file and reason. The files are parsed once.
    If no line is accepted and a snapshot already exists, keeps it and raises `ValueError`.
    """
    with scratch_scope(spark):
        parsed = materialize(parse_lines(read_lines(spark, inbox)))
        claims = filter_accepted(parsed).select(*CLAIM_COLUMNS)
        return _publish_screening(
            claims, filter_rejected(parsed), inbox, folder, thresholds
        )


def screen_claim_files(
    spark: SparkSession,
    path: str,
    folder: str,
    thresholds: Thresholds = THRESHOLDS,
    *,
    visit_times: bool | None = None,
    date_formats: Sequence[str] = (),
    quoted_records: bool = True,
) -> Commit:
    """Screen a CSV file or a folder of CSV files, mapping columns by each file's header.

    Records from all files are scored together and published as the `scored` snapshot, including
    any extra columns and visit times. Malformed records go to `rejects` and are excluded from all
    statistics; see `read_by_header`. An invalid header raises an error, as does input with no valid
    records if a snapshot already exists. In both cases the previous snapshot is kept.
    """
    with scratch_scope(spark):
        records = read_by_header(
            spark,
            path,
            visit_times=visit_times,
            date_formats=date_formats,
            quoted_records=quoted_records,
        )
        claims = select_valid_claims(records)
        rejects = select_malformed_records(records)
        return _publish_screening(claims, rejects, path, folder, thresholds)


def quarantine_lines(lines: DataFrame, folder: str) -> Commit:
    """Publish lines that fail claims schema validation as `rejects`, for senders to correct."""
    rejects = filter_rejected(parse_lines(lines))
    return CommitFolder(lines.sparkSession, folder).replace({"rejects": rejects})


def screen_against_history(
    claims: DataFrame,
    baseline_before: date,
    folder: str,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Fit and save a baseline on visits before a cutoff date, then score the rest against it.

    Later claims do not affect the baseline. Burst detection uses all claims, because a burst may
    span the cutoff.
    """
    spark = claims.sparkSession
    is_history = col("visit_date") < baseline_before
    _, burst_patients = run_concurrently(
        spark,
        lambda: Baseline.fit(claims.filter(is_history), thresholds.iqr_multiplier).save(
            folder
        ),
        lambda: fit_burst_patients(claims, thresholds),
    )
    rules = FittedRules(
        Baseline.load(spark, folder), burst_patients, thresholds.z_threshold
    )
    return rules.apply(claims.filter(~is_history))


def partition_snapshot(scored: DataFrame) -> Partitioned:
    """Partition and sort scored claims by the columns that reports filter on, without a shuffle.

    Partitioning by `is_flagged` lets worklists prune all unflagged files. Sorting each file by
    employer enables Parquet data skipping for employer filters; partitioning by employer would
    require a shuffle or produce many small files.
    """
    sort_columns = [
        name for name in ("is_flagged", "employer_id") if name in scored.columns
    ]
    return Partitioned(scored.sortWithinPartitions(*sort_columns), "is_flagged")


def _publish_screening(
    claims: DataFrame,
    rejects: DataFrame,
    source: str,
    folder: str,
    thresholds: Thresholds,
) -> Commit:
    commit_folder = CommitFolder(claims.sparkSession, folder)
    if commit_folder.commits() and claims.isEmpty():
        reason_counts = dict(rejects.groupBy("reason").count().collect())
        raise ValueError(
            f"no line in {source} is a claim, so {folder} is unchanged: {reason_counts}"
        )
    # Keep tasks small: during burst detection, each task sorts or groups all the visits it reads.
    with small_splits(claims.sparkSession), small_tasks(claims):
        scored = partition_snapshot(score_claims(claims, thresholds))
        return commit_folder.replace({"scored": scored, "rejects": rejects})
