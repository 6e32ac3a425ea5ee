"""Score new and amended claims against a static baseline as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimsieve.rules.scoring import Baseline
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.commits import CommitFolder
from claimsieve.streaming.runner import deduplicate_stream, start_foreach_batch

VERDICT_SCHEMA = (
    "change_id bigint, claim_id string, provider_z_score double, lower_bound double, "
    "upper_bound double, flagged_provider boolean, flagged_amount boolean, is_flagged boolean"
)


def extract_incoming_claims(changes: DataFrame) -> DataFrame:
    """Return deduplicated non-void changes with only the columns needed for scoring."""
    required_columns = (
        "change_id",
        "claim_id",
        "provider_id",
        "diagnosis_category",
        "claim_amount",
    )
    non_void_changes = changes.filter(col("change_type") != "void")
    return deduplicate_stream(non_void_changes.select(*required_columns))


def score_incoming_claims(
    claims: DataFrame, baseline: Baseline, z_threshold: float
) -> DataFrame:
    """Apply the provider and amount rules to each incoming claim."""
    return baseline.apply(claims, z_threshold).select(
        "change_id",
        "claim_id",
        "provider_z_score",
        "lower_bound",
        "upper_bound",
        "flagged_provider",
        "flagged_amount",
        (col("flagged_provider") | col("flagged_amount")).alias("is_flagged"),
    )


def start_scoring(
    changes: DataFrame,
    baseline: Baseline,
    folder: str,
    *,
    z_threshold: float = THRESHOLDS.z_threshold,
    every: str | None = None,
) -> StreamingQuery:
    """Append a scoring result for each non-void change. Pass the same baseline on restart."""
    sink = CommitFolder(changes.sparkSession, f"{folder}/scored")

    # Unlike a stream-static join, a per-batch lookup can salt a skewed provider key.
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.commit(
            {"verdicts": score_incoming_claims(batch_df, baseline, z_threshold)},
            batch_id,
        )

    return start_foreach_batch(
        extract_incoming_claims(changes), folder, score_batch, every=every
    )


def read_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all committed scoring results, one per scored change."""
    return CommitFolder(spark, f"{folder}/scored").read_all("verdicts", VERDICT_SCHEMA)
