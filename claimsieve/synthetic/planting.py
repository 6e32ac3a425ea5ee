"""Inject one fraud pattern per rule into any deduplicated claims table and label the affected rows."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
)

from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.measures import safe_divide
from claimsieve.operators.lookup import with_membership_flag
from claimsieve.operators.sampling import exact_sample, with_random_row_numbers
from claimsieve.schema import CLAIM_COLUMNS, LABEL
from claimsieve.sources.workspace import run_concurrently, materialize
from claimsieve.synthetic.claims import (
    CLAIM_ID_PATTERN,
    VISIT_PERIOD,
    claim_id,
    round_amount,
    sample_tariff_amount,
)
from claimsieve.synthetic.urn import RowSampler

# Maps each fraud pattern to its boolean marker column.
PATTERNS = {"markup": "marked_up", "spike": "spiked", "burst": "is_new"}

# Burst timing, in days: the minimum gap between the burst start and the end of the period,
# the range of visit offsets from the burst start, and the range of reporting delays.
_BURST_MARGIN = timedelta(days=20)
_BURST_VISIT_OFFSETS = (0, 15)
_BURST_REPORT_DELAYS = (1, 10)


def inject_markup(
    claims: DataFrame,
    providers: DataFrame,
    *,
    factor_range: tuple[float, float] = (2.5, 4.5),
    seed: int = 42,
) -> DataFrame:
    """Inflate every claim from a test-pool provider by a per-claim random factor.

    Appends `original_amount` and `marked_up`.
    """
    marked = with_membership_flag(
        claims, providers.filter("test_pool"), "provider_id", "marked_up"
    )
    return _inflate_amounts(
        marked,
        "marked_up",
        RandomDraws(seed, "claim_id").uniform("markup", *factor_range),
    )


def inject_spikes(
    claims: DataFrame,
    *,
    fraction: float = 0.015,
    factor_range: tuple[float, float] = (5.0, 8.0),
    seed: int = 42,
) -> DataFrame:
    """Uniformly sample an exact fraction of the claims and inflate each by a random factor.

    The sample size is rounded half to even. Appends `original_amount` and `spiked`.
    """

    def sample_size(population: Column) -> Column:
        return bround(population * lit(Decimal(str(fraction))))

    sampled = exact_sample(
        claims.select("claim_id"), ["claim_id"], sample_size, seed=seed, name="spiked"
    )
    sampled_ids = materialize(sampled.select("claim_id"))
    marked = with_membership_flag(
        claims, sampled_ids, "claim_id", "spiked", is_rare=True
    )
    return _inflate_amounts(
        marked, "spiked", RandomDraws(seed, "claim_id").uniform("spike", *factor_range)
    )


def make_bursts(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    *,
    one_member_in: int = 200,
    burst_size_range: tuple[int, int] = (6, 10),
    period: tuple[date, date] = VISIT_PERIOD,
    seed: int = 42,
) -> DataFrame:
    """Generate a burst of labelled claims at regular prices for each member in a random sample.

    Claim IDs continue from the highest number in `claims`. Pass the result to `inject_bursts`.
    """
    member_draws = RandomDraws(seed, "patient_id")
    visit_draws = RandomDraws(seed, "patient_id", "visit_no")

    def sample_size(population: Column) -> Column:
        return ceil(population / one_member_in)

    def generate_numbered_visits() -> DataFrame:
        sampled_members = exact_sample(
            members, ["patient_id"], sample_size, seed=seed, name="burst/member"
        )
        visit_numbers = sequence(
            lit(1), member_draws.integer("burst/size", *burst_size_range)
        )
        visits = sampled_members.select(
            *members.columns, explode(visit_numbers).alias("visit_no")
        )
        return with_random_row_numbers(
            materialize(visits), ["patient_id", "visit_no"], "number", seed=seed
        )

    visits, provider_sampler, category_sampler, max_claim_number = run_concurrently(
        claims.sparkSession,
        generate_numbered_visits,
        lambda: RowSampler.of(providers.select("provider_id"), "provider_id"),
        lambda: RowSampler.of(category_costs, "diagnosis_category"),
        lambda: _max_claim_number(claims),
    )
    visits = provider_sampler.draw(visits, visit_draws, "burst/provider")
    visits = category_sampler.draw(visits, visit_draws, "burst/category")

    start = member_draws.day("burst/start", period[0], period[1] - _BURST_MARGIN)
    offset = visit_draws.integer("burst/visit", *_BURST_VISIT_OFFSETS).cast("int")
    delay = visit_draws.integer("burst/delay", *_BURST_REPORT_DELAYS).cast("int")
    new_claims = visits.withColumn("visit_date", date_add(start, offset)).withColumns(
        {
            "claim_id": claim_id(lit(max_claim_number) + col("number")),
            "claim_amount": sample_tariff_amount(visit_draws, "burst/amount"),
            "report_date": date_add("visit_date", delay),
            LABEL: lit(True),
        }
    )
    return materialize(new_claims.select(*CLAIM_COLUMNS))


def inject_bursts(claims: DataFrame, bursts: DataFrame) -> DataFrame:
    """Union `claims` with the output of `make_bursts`. Appends `is_new` to mark the burst claims."""
    return claims.withColumn("is_new", lit(False)).unionByName(
        bursts.withColumn("is_new", lit(True)), allowMissingColumns=True
    )


def inject_fraud(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    category_costs: DataFrame,
    *,
    seed: int = 42,
) -> DataFrame:
    """Inject markups, then spikes, then bursts, and append the marker columns in `PATTERNS`.

    A markup and a spike can compound. Neither is applied to burst claims.
    """
    claims = materialize(claims)
    inflated, bursts = run_concurrently(
        claims.sparkSession,
        lambda: inject_spikes(inject_markup(claims, providers, seed=seed), seed=seed),
        lambda: make_bursts(claims, members, providers, category_costs, seed=seed),
    )
    all_claims = inject_bursts(inflated.drop("original_amount"), bursts)
    return all_claims.fillna(False, list(PATTERNS.values()))


def detection_by_pattern(scored: DataFrame) -> DataFrame:
    """Compute the flag rate per fraud pattern, including `none`, from scored `inject_fraud` output."""
    conditions = {pattern: col(marker_col) for pattern, marker_col in PATTERNS.items()}
    conditions["none"] = ~greatest(*PATTERNS.values())
    pattern_counts = [
        struct(
            lit(pattern).alias("pattern"),
            count_if(condition).alias("claim_count"),
            count_if(condition & col("is_flagged")).alias("flagged_count"),
        )
        for pattern, condition in conditions.items()
    ]
    return (
        scored.agg(array(*pattern_counts).alias("patterns"))
        .select(inline("patterns"))
        .withColumn("flag_rate", safe_divide("flagged_count", "claim_count"))
    )


def _inflate_amounts(claims: DataFrame, marker_col: str, factor: Column) -> DataFrame:
    if LABEL not in claims.columns:
        claims = claims.withColumn(LABEL, lit(False))
    is_marked = col(marker_col)
    amount = col("claim_amount")
    base_columns = claims.drop(marker_col, "original_amount").columns
    return claims.withColumns(
        {
            "original_amount": amount,
            "claim_amount": when(is_marked, round_amount(amount * factor)).otherwise(
                amount
            ),
            LABEL: is_marked | col(LABEL),
        }
    ).select(*base_columns, "original_amount", marker_col)


def _max_claim_number(claims: DataFrame) -> Decimal:
    claim_number = regexp_extract("claim_id", CLAIM_ID_PATTERN, 1).try_cast(
        "decimal(37, 0)"
    )
    return claims.agg(F.max(claim_number)).first()[0] or Decimal(0)
