"""Tests for column expressions: text formatting, identifiers, intervals and random draws."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from claimsieve.functions import text
from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.measures import log_bucket, wilson_interval
from claimsieve.synthetic.claims import round_amount
from tests.support.books import day, to_frame


def evaluate(spark, function, *inputs):
    return list(
        spark.range(1).select(*[function(lit(value)) for value in inputs]).first()
    )


def test_format_id_pads_without_truncating(spark):
    actual = evaluate(
        spark, lambda number: text.format_id("PROV", number, 3), 7, 999, 1000, 10**12
    )
    assert actual == ["PROV007", "PROV999", "PROV1000", "PROV1000000000000"]


def test_rupiah_text_rounds_ties_to_even(spark):
    actual = evaluate(spark, text.rupiah_text, 1_234_000.0, -5_000.0, 0.5, 1.5, -0.4)
    assert actual == ["Rp 1,234,000", "Rp -5,000", "Rp 0", "Rp 2", "Rp 0"]


def test_percent_text_rounds_ties_to_even(spark):
    actual = evaluate(spark, text.percent_text, 10.34, 100.0, 6.25, 18.75, 0.15)
    assert actual == ["10.3%", "100.0%", "6.2%", "18.8%", "0.2%"]


def test_amounts_round_to_thousands_with_ties_to_even(spark):
    actual = evaluate(
        spark, round_amount, 1_499.9, 1_500.0, 2_500.0, -2_501.0, math.nan
    )
    assert actual == pytest.approx([1_000, 2_000, 2_000, -3_000, math.nan], nan_ok=True)


def test_log_bucket_is_monotonic(spark):
    sorted_values = [-1.7e308, -1.0, -5e-324, 0.0, 5e-324, 0.9, 1.0, 1.1, 1.7e308]
    buckets = evaluate(spark, lambda value: log_bucket(value, 2**35), *sorted_values)
    assert buckets == sorted(set(buckets))


def test_wilson_interval(spark):
    def interval(counts):
        return array(*wilson_interval(counts[0], counts[1]))

    mixed, no_successes, all_successes, no_trials = evaluate(
        spark, interval, [81, 263], [0, 20], [20, 20], [0, 0]
    )
    assert mixed == pytest.approx([0.2553, 0.3662], abs=1e-4)
    assert no_successes == [0.0, pytest.approx(0.1611, abs=1e-4)]
    assert all_successes == [pytest.approx(0.8389, abs=1e-4), 1.0]
    assert no_trials == [None, None]


def test_draws_match_expected_distributions_and_are_uncorrelated(spark):
    count, draws = 100_000, RandomDraws(42, "id")
    expected = {
        "uniform": (draws.uniform("a", 2, 8), 5, 3),
        "integer": (draws.integer("b", 1, 6), 3.5, 35 / 12),
        "chance": (draws.chance("c", 0.08).cast("int"), 0.08, 0.08 * 0.92),
        "exponential": (draws.exponential("d", 10), 10, 100),
        "normal": (draws.normal("e", 35, 12), 35, 144),
        "poisson": (draws.resample_weight("f"), 1, 1),
        "other seed": (RandomDraws(43, "id").uniform("a", 2, 8), 5, 3),
    }
    columns = [column.alias(name) for name, (column, _, _) in expected.items()]
    samples = to_frame(spark.range(count).select(*columns))
    for name, (_, mean, variance) in expected.items():
        assert samples[name].mean() == pytest.approx(
            mean, abs=5 * math.sqrt(variance / count)
        )
        assert samples[name].var() == pytest.approx(variance, rel=0.05)
    assert np.abs(
        samples.corr().to_numpy() - np.eye(len(expected))
    ).max() < 5 / math.sqrt(count)


def test_random_date_range_is_inclusive(spark):
    days = (
        spark.range(200)
        .select(RandomDraws(1, "id").day("a", day(0), day(2)))
        .distinct()
    )
    assert sorted(days.collect()) == [(day(0),), (day(1),), (day(2),)]
