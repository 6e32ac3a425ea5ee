"""Per-claim fraud signals shared by the models. No signal uses labels or claim ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log, when

from claimsieve.functions.measures import clamp, null_to_false, is_positive
from claimsieve.functions.periods import quarter_start
from claimsieve.investigation.amounts import VISIT_KEY
from claimsieve.operators.lookup import attach, attach_sparse
from claimsieve.operators.quantiles import exact_quantiles
from claimsieve.operators.repeats import split_duplicate_candidates
from claimsieve.rules.frequency import daily_claims, day_range_window
from claimsieve.sources.workspace import run_concurrently, is_large_scan, materialize

# Thresholds for binning each signal into levels; level 0 is normal. The first three signals are
# natural logarithms of a price ratio.
SIGNAL_THRESHOLDS = {
    "price": (0.3, 0.6, 0.8, 1.0, 1.2, 1.4, 1.7, 2.0),
    "provider_price": (0.1, 0.2, 0.35, 0.5, 0.7, 0.9),
    "provider_quarter_price": (0.1, 0.2, 0.35, 0.5, 0.7, 0.9),
    "visit_surge": (0.5, 1.3, 2.1, 2.9, 3.7, 4.5, 6.0),
    "rebilled": (0.5,),
}
MAX_LEVELS = {
    signal: len(thresholds) for signal, thresholds in SIGNAL_THRESHOLDS.items()
}

# A provider's mean price is smoothed with this many pseudo-claims at the median price, and each
# claim's log ratio is clamped to this limit, so that a single outlier does not flag a provider.
_PRIOR_CLAIMS = 3
_PRICE_LIMIT = 1.5

# The surge window extends this many days either side of a visit. A baseline window of this many
# days adjoins it on each side.
_SURGE_HALF_WINDOW_DAYS = 15
_BASELINE_RATE_DAYS = 180


def with_signals(claims: DataFrame) -> DataFrame:
    """Append the level of each signal to a materialized table of deduplicated claims.

    - `price`: the claim amount relative to the median of its diagnosis category.
    - `provider_price`, `provider_quarter_price`: the provider's mean `price`, overall and in the
      visit's quarter. Unlike the provider rule, they adjust for the provider's diagnosis mix.
    - `visit_surge`: the patient's other claims around the visit, relative to their baseline rate.
    - `rebilled`: the same visit was reported on an earlier date.
    """
    quarter = coalesce(quarter_start("visit_date").cast("string"), lit("undated"))
    priced_claims = _with_price(claims).withColumn("visit_quarter", quarter)
    provider_prices, surges, first_reports = run_concurrently(
        claims.sparkSession,
        lambda: materialize(_nonzero_signal_levels(_provider_prices(priced_claims))),
        lambda: materialize(_nonzero_signal_levels(_visit_surges(claims))),
        lambda: materialize(_first_reports(claims)),
    )
    signals_df = attach_sparse(
        priced_claims.withColumn("price", _signal_level("price")),
        (first_reports, VISIT_KEY),
        (surges, ["patient_id", "visit_date"]),
        (provider_prices, ["provider_id", "visit_quarter"]),
    )
    signals_df = signals_df.withColumn(
        "rebilled", (col("report_date") > col("first_report")).cast("int")
    ).withColumn("rebilled", _signal_level("rebilled"))
    levels = [coalesce(signal, lit(0)).alias(signal) for signal in SIGNAL_THRESHOLDS]
    return signals_df.select(*claims.columns, *levels)


def _nonzero_signal_levels(signals_df: DataFrame) -> DataFrame:
    """Replace raw signal values with their levels and keep rows with any level above 0."""
    levels = {
        signal: _signal_level(signal)
        for signal in SIGNAL_THRESHOLDS
        if signal in signals_df.columns
    }
    return signals_df.withColumns(levels).filter(sum(map(col, levels)) > 0)


def _signal_level(signal: str) -> Column:
    exceeded = [
        null_to_false(col(signal) > threshold).cast("int")
        for threshold in SIGNAL_THRESHOLDS[signal]
    ]
    return sum(exceeded).alias(signal)


def _with_price(claims: DataFrame) -> DataFrame:
    is_billed = is_positive("claim_amount")
    medians = exact_quantiles(
        claims.filter(is_billed),
        ["diagnosis_category"],
        "claim_amount",
        {"median": 0.5},
    )
    joined_df = attach(claims, materialize(medians), "diagnosis_category")
    return joined_df.withColumn(
        "price", when(is_billed, log("claim_amount") - log("median"))
    )


def _provider_prices(priced_claims: DataFrame) -> DataFrame:
    clamped_price = clamp("price", -_PRICE_LIMIT, _PRICE_LIMIT)
    by_provider = Window.partitionBy("provider_id")
    provider_mean = F.sum("excess").over(by_provider) / (
        F.sum("claims").over(by_provider) + _PRIOR_CLAIMS
    )
    return (
        priced_claims.dropna(subset=["provider_id", "price"])
        .groupBy("provider_id", "visit_quarter")
        .agg(F.sum(clamped_price).alias("excess"), count("*").alias("claims"))
        .select(
            "provider_id",
            "visit_quarter",
            provider_mean.alias("provider_price"),
            (col("excess") / (col("claims") + _PRIOR_CLAIMS)).alias(
                "provider_quarter_price"
            ),
        )
    )


def _visit_surges(claims: DataFrame) -> DataFrame:
    """Return visit days whose rolling claim count exceeds expectations, with the relative excess.

    The baseline is the patient's own rate before or after the window, whichever is higher, so an
    id with consistently high volume, such as one shared by walk-ins, is not flagged.
    """

    def count_claims(start_day: int, end_day: int) -> Column:
        return F.sum("claims").over(day_range_window("patient_id", start_day, end_day))

    inner_days = _SURGE_HALF_WINDOW_DAYS
    outer_days = _SURGE_HALF_WINDOW_DAYS + _BASELINE_RATE_DAYS
    baseline = greatest(
        count_claims(-outer_days, -inner_days - 1),
        count_claims(inner_days + 1, outer_days),
        lit(0),
    )
    expected = 1 + baseline * (2 * inner_days + 1) / _BASELINE_RATE_DAYS
    surge = count_claims(-inner_days, inner_days) / expected - 1
    return (
        daily_claims(claims)
        .select("patient_id", "visit_date", surge.alias("visit_surge"))
        .filter(col("visit_surge") > SIGNAL_THRESHOLDS["visit_surge"][0])
    )


def _first_reports(claims: DataFrame) -> DataFrame:
    visits = claims.dropna(subset=list(VISIT_KEY))
    if is_large_scan(visits):
        visits, _ = split_duplicate_candidates(visits, *VISIT_KEY)
    return (
        visits.groupBy(*VISIT_KEY)
        .agg(
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
        )
        .filter(col("first_report") < col("last_report"))
    )
