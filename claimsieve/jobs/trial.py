"""End-to-end trial of the rules: generate, publish and screen labelled claims, then evaluate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsieve.evaluation.accuracy import precision_recall
from claimsieve.jobs.labelled_data import build_labelled_claims
from claimsieve.jobs.screening import screen_claim_files
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.publishing import check_publishable, publish_claims
from claimsieve.sources.workspace import scratch_scope


@dataclass(frozen=True)
class TrialResult:
    """Stored trial outputs: `scored` claims and their `precision_recall` as `validation`."""

    scored: DataFrame
    validation: DataFrame


def run_trial(
    count: int,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    path: str,
    folder: str,
    *,
    thresholds: Thresholds = THRESHOLDS,
    seed: int = 42,
) -> TrialResult:
    """Publish the output of `build_labelled_claims` as CSV directly in `path`, then screen it.

    Screening reads only the exported files, as it would any sender's, so the trial covers both the
    file format and the rules. The snapshot goes to `folder` and the metrics to `folder/validation`.
    """
    spark = members.sparkSession
    check_publishable(spark, path)
    with scratch_scope(spark):
        publish_claims(
            build_labelled_claims(count, members, providers, category_costs, seed=seed),
            path,
        )
    scored = screen_claim_files(spark, path, folder, thresholds).read("scored")
    metrics_folder = CommitFolder(spark, f"{folder}/validation")
    commit = metrics_folder.replace({"validation": precision_recall(scored)})
    return TrialResult(scored, commit.read("validation"))
