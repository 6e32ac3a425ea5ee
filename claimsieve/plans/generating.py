"""Labelled synthetic test data, sized to match the real tables."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.jobs.labelled_data import backtest_rules, generate_labelled_claims
from claimsieve.jobs.trial import run_trial
from claimsieve.operators import sampling
from claimsieve.sources.exports import read_claims_csv
from claimsieve.sources.tables import (
    deduplicate_claims,
    read_claims,
    read_table,
    read_tables,
)
from claimsieve.sources.workspace import materialize, new_shared_path
from claimsieve.synthetic import dimensions, planting
from claimsieve.synthetic.claims import make_claims

CLAIMS_PER_MEMBER = 4
SHUFFLE_SEED = 3


def synth_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List synthetic employers and providers, matching the real row counts, and the tariff costs."""
    employers, providers, costs = read_tables(
        spark, data_dir, "employers", "providers", "category_costs"
    )
    return dimensions.list_dimensions(
        dimensions.make_employers(spark, employers.count()),
        dimensions.make_providers(spark, providers.count()),
        costs,
    )


def synth_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic members table with the same row count as the real one."""
    members, employers = read_tables(spark, data_dir, "members", "employers")
    return dimensions.make_members(members.count(), employers)


def synth_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate non-fraudulent claims for the real members, four per member on average."""
    members, providers, costs = _read_claim_dimensions(spark, data_dir)
    return make_claims(CLAIMS_PER_MEMBER * members.count(), members, providers, costs)


def inject_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claims, then inflate and label those from providers in the test pool."""
    providers = read_table(spark, data_dir, "providers")
    return planting.inject_markup(
        deduplicate_claims(read_claims(spark, data_dir)), providers
    )


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claims, then inflate and label exactly 1.5% of them."""
    return planting.inject_spikes(
        materialize(deduplicate_claims(read_claims(spark, data_dir)))
    )


def inject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims plus a burst of labelled claims for one member in 200."""
    claims = read_claims(spark, data_dir)
    bursts = planting.make_bursts(claims, *_read_claim_dimensions(spark, data_dir))
    return planting.inject_bursts(claims, bursts)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the claims a reproducible random order."""
    return sampling.seeded_shuffle(
        read_claims(spark, data_dir), "claim_id", seed=SHUFFLE_SEED
    )


def synth_labelled_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write synthetic claims with all three fraud patterns to CSV and read them back."""
    members, providers, costs = _read_claim_dimensions(spark, data_dir)
    claim_count = CLAIMS_PER_MEMBER * members.count()
    output = output or new_shared_path(spark, "labelled-claims")
    generate_labelled_claims(claim_count, members, providers, costs, output)
    return read_claims_csv(spark, output)


def generate_publish_and_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish synthetic claims as CSV in `output/claims`, screen them and return the scored rows."""
    members, providers, costs = _read_claim_dimensions(spark, data_dir)
    claim_count = CLAIMS_PER_MEMBER * members.count()
    output = output or new_shared_path(spark, "trial")
    return run_trial(
        claim_count, members, providers, costs, f"{output}/claims", output
    ).scored


def planted_fraud_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the rules' detection rate for each pattern injected into the non-fraudulent claims."""
    output = output or new_shared_path(spark, "backtest")
    return backtest_rules(
        read_claims(spark, data_dir), *_read_claim_dimensions(spark, data_dir), output
    )


def _read_claim_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "members", "providers", "category_costs")
