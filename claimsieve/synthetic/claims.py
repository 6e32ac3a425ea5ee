"""Generate synthetic legitimate claims for a set of members."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, greatest, lit, rint, when

from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.measures import ColumnOrName
from claimsieve.functions.text import format_id
from claimsieve.schema import AMOUNT_STEP, CLAIM_COLUMNS, LABEL, MIN_AMOUNT
from claimsieve.sources.workspace import run_concurrently
from claimsieve.synthetic.urn import RowSampler

# Inclusive date range for synthetic visits.
VISIT_PERIOD = (date(2025, 1, 1), date(2026, 6, 30))

CLAIM_ID_PATTERN = r"\ACLM(\d{6,})\z"


def claim_id(number: ColumnOrName) -> Column:
    """Format a sequence number as a claim ID, such as CLM000001."""
    return format_id("CLM", number, 6)


def round_amount(amount: Column) -> Column:
    """Round to the nearest billing step, ties to even. Null and NaN are preserved."""
    return rint(amount / AMOUNT_STEP) * AMOUNT_STEP


def sample_tariff_amount(draws: RandomDraws, name: str) -> Column:
    """Sample a legitimate amount from a normal distribution with `mean_cost` and `std_cost`."""
    cost = draws.normal(name, col("mean_cost"), col("std_cost"))
    return round_amount(greatest(cost, lit(MIN_AMOUNT)))


def make_claims(
    count: int,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    *,
    pool_share: float = 0.08,
    mean_report_delay: float = 10.0,
    period: tuple[date, date] = VISIT_PERIOD,
    seed: int = 42,
) -> DataFrame:
    """Generate `count` claims labelled legitimate, sampling member, category and date uniformly.

    A fraction `pool_share` goes to providers in the test pool and the rest to the other providers.
    If either group is empty, the other gets every claim. Report delays are exponentially
    distributed.
    """
    spark = members.sparkSession
    in_pool = col("test_pool")
    patient_sampler, category_sampler, pool_sampler, non_pool_sampler = (
        run_concurrently(
            spark,
            lambda: RowSampler.of(members, "patient_id"),
            lambda: RowSampler.of(category_costs, "diagnosis_category"),
            lambda: RowSampler.of(
                providers.filter(in_pool).select("provider_id"), "provider_id"
            ),
            lambda: RowSampler.of(
                providers.filter(~in_pool).select("provider_id"), "provider_id"
            ),
        )
    )
    provider_sampler = pool_sampler.followed_by(non_pool_sampler)
    if not (pool_sampler.size and non_pool_sampler.size):
        pool_share = float(pool_sampler.size > 0)

    draws = RandomDraws(seed, "id")
    provider_index = when(
        draws.chance("claim/pool", pool_share),
        draws.integer("claim/provider", 1, pool_sampler.size),
    ).otherwise(
        draws.integer("claim/provider", pool_sampler.size + 1, provider_sampler.size)
    )
    delay = draws.exponential("claim/delay", mean_report_delay).cast("int")

    claims = provider_sampler.take(spark.range(1, count + 1), provider_index)
    claims = patient_sampler.draw(claims, draws, "claim/patient")
    claims = category_sampler.draw(claims, draws, "claim/category")
    return (
        claims.withColumn("visit_date", draws.day("claim/visit", *period))
        .withColumns(
            {
                "claim_id": claim_id("id"),
                "claim_amount": sample_tariff_amount(draws, "claim/amount"),
                "report_date": date_add("visit_date", delay),
                LABEL: lit(False),
            }
        )
        .select(*CLAIM_COLUMNS)
    )
