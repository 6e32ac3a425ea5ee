"""Labelled data for testing the rules: a synthetic dataset, or real claims with injected fraud."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from claimsieve.evaluation.accuracy import label_counts
from claimsieve.functions.draws import RandomDraws
from claimsieve.rules.scoring import score_claims
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import CLAIM_COLUMNS, LABEL
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.exports import write_csv
from claimsieve.sources.tables import literal_table, deduplicate_claims
from claimsieve.sources.workspace import scratch_scope
from claimsieve.synthetic.claims import make_claims
from claimsieve.synthetic.planting import detection_by_pattern, inject_fraud


def build_labelled_claims(
    count: int,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    *,
    seed: int,
) -> DataFrame:
    """Generate `count` legitimate claims, inject the three fraud patterns and shuffle by `seed`."""
    legitimate = make_claims(count, members, providers, category_costs, seed=seed)
    labelled = inject_fraud(legitimate, members, providers, category_costs, seed=seed)
    shuffle_key = RandomDraws(seed, "claim_id").bits("place")
    return (
        labelled.select(*CLAIM_COLUMNS)
        .repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
    )


def generate_labelled_claims(
    count: int,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    folder: str,
    *,
    seed: int = 42,
) -> DataFrame:
    """Generate `count` legitimate claims, inject the three fraud patterns and write shuffled CSV.

    The dataset replaces the previous export in `folder`; read it with `read_claims_csv`. A
    `summary` of total and labelled row counts is written alongside it and returned.
    """
    spark = members.sparkSession
    with scratch_scope(spark):
        shuffled = build_labelled_claims(
            count, members, providers, category_costs, seed=seed
        )

        def write(path: str) -> None:
            # Collect counts in the write tasks. Each task is reported once, even if retried.
            observation = Observation()
            write_csv(shuffled.observe(observation, *label_counts()), f"{path}/claims")
            summary = literal_table(spark, [observation.get.values()], *observation.get)
            summary.to(shuffled.agg(*label_counts()).schema).write.parquet(
                f"{path}/summary"
            )

        return CommitFolder(spark, folder).replace(write, keep=0).read("summary")


def backtest_rules(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    folder: str,
    *,
    thresholds: Thresholds = THRESHOLDS,
    seed: int = 42,
) -> DataFrame:
    """Inject the three fraud patterns into claims labelled legitimate and measure detection.

    The resulting claims, with an indicator column per pattern, are saved in `folder` as `planted`.
    """
    spark = claims.sparkSession
    with scratch_scope(spark):
        legitimate = deduplicate_claims(claims.filter(~col(LABEL)))
        labelled = inject_fraud(
            legitimate, members, providers, category_costs, seed=seed
        )
        commit = CommitFolder(spark, folder).replace({"planted": labelled})
    return detection_by_pattern(score_claims(commit.read("planted"), thresholds))
