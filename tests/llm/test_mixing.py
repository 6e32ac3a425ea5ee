"""Test mixture targets and rates (hand-computed, bisection and optimality checks) and rounding error."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimsieve.llm.corpus import word_count
from claimsieve.llm.mixing import SourceMixture, cycled_weights
from tests.llm.support import (
    documents,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, tokens long"
WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 3000
        + ["mid"] * 1100
        + [None] * 500
        + ["rare"] * 20
        + ["unwanted"] * 50
    )
    rows = [
        (n, source, int(rng.lognormvariate(5, 1.2))) for n, source in enumerate(sources)
    ]
    edge_cases = [
        rows[0],
        (None, "hot", 9),
        (-1, "mid", None),
        (-2, "void", 0),
        (-3, "hot", 40_000),
    ]
    return rows + edge_cases


@pytest.fixture(scope="module")
def weights(spark):
    source_weights = [
        ("hot", 1.0),
        ("mid", 1.0),
        ("mid", 1.0),
        (None, 1.0),
        ("rare", 4.0),
        ("void", 1.0),
    ]
    return table(
        spark, [*source_weights, ("absent", 5.0), ("unwanted", None)], WEIGHT_SCHEMA
    )


@pytest.fixture(scope="module")
def mix(spark, rows, weights):
    return SourceMixture(
        with_clashing_columns(table(spark, rows, DOCUMENT_SIZE_SCHEMA)),
        col("tokens"),
        weights,
    )


@pytest.fixture(scope="module")
def sources(mix):
    decisions = mix.decisions().select(
        "source", "size", "source_size", "target", "rate", "copies"
    )
    return dict(list(decisions.toPandas().fillna({"source": "null"}).groupby("source")))


def test_capped_source_shortfall_is_redistributed_by_weight(sources):
    sizes = {name: group["size"].sum() for name, group in sources.items()}
    tokens_per_weight = (sum(sizes.values()) - 3 * sizes["rare"]) / 4
    expected = {
        "hot": tokens_per_weight,
        "mid": 2 * tokens_per_weight,
        "null": tokens_per_weight,
        "rare": 3 * sizes["rare"],
    }
    assert 2 * tokens_per_weight < 3 * sizes["mid"]
    for name, group in sources.items():
        assert (group.source_size == sizes[name]).all()
        assert group.target.to_numpy() == pytest.approx(expected.get(name, 0))


@pytest.mark.parametrize("name", ["hot", "mid", "null"])
def test_rates_follow_single_exponential_tilt_and_meet_target(sources, name):
    group = sources[name]
    assert (group.rate * group["size"]).sum() == pytest.approx(
        group.target.iloc[0], rel=2e-6
    )
    uncapped = group[(group["size"] > 0) & (group.rate < 3)]
    tilt = np.median(np.log(uncapped.rate) / uncapped["size"])
    assert group.rate.to_numpy() == pytest.approx(
        np.exp(np.minimum(tilt * group["size"], np.log(3)))
    )


def solve_by_bisection(increasing_fn, target, low, high):
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid).sum() < target else (low, mid)
    return increasing_fn(high)


def reference_token_allocation(sizes, target):
    max_log_rate = np.log(3)
    return solve_by_bisection(
        lambda tilt: sizes * np.exp(np.minimum(tilt * sizes, max_log_rate)),
        target,
        -9,
        9,
    )


def test_targets_and_rates_match_bisection_reference(spark):
    rng = np.random.default_rng(0)
    sizes_by_source = [
        rng.integers(1, 400, count) for count in (300, 1, 2, 9, 25, 60, 14)
    ]
    source_weights = np.array([1, 2, 3, 1, 2, 3, 1.0])
    totals = np.array([sizes.sum() for sizes in sizes_by_source])
    targets = solve_by_bisection(
        lambda scale: np.minimum(scale * source_weights, 3 * totals),
        totals.sum(),
        0,
        1e9,
    )
    initially_capped = (
        source_weights / source_weights.sum() * totals.sum() >= 3 * totals
    )
    assert 0 < initially_capped.sum() < (targets == 3 * totals).sum()
    expected = [
        (str(source), int(size), targets[source], tokens / size)
        for source, sizes in enumerate(sizes_by_source)
        for size, tokens in zip(
            sizes, reference_token_allocation(sizes, targets[source])
        )
    ]
    docs = table(
        spark, [(n, *row[:2]) for n, row in enumerate(expected)], DOCUMENT_SIZE_SCHEMA
    )
    weights = table(
        spark,
        [(str(n), weight) for n, weight in enumerate(source_weights.tolist())],
        WEIGHT_SCHEMA,
    )
    actual = collect_sorted_tuples(
        SourceMixture(docs, col("tokens"), weights).decisions(),
        "doc_id",
        "target",
        "rate",
    )
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.array([row[2:] for row in expected]), 1e-3
    )


def test_copy_counts_are_rounded_rates_and_approximate_target(sources):
    for group in sources.values():
        assert group.copies.between(np.floor(group.rate), np.ceil(group.rate)).all()
        assert group.copies.max() <= 3
        assert (group.copies * group["size"]).sum() == pytest.approx(
            group.target.iloc[0], rel=2e-4
        )
    assert (
        sources["void"].copies.tolist() == [1] and not sources["unwanted"].copies.any()
    )


def test_mixed_corpus_replicates_entire_rows(mix):
    decisions = mix.decisions()
    mixed = mix.documents()
    expected = [
        (row.doc_id, "mine") for row in decisions.collect() for _ in range(row.copies)
    ]
    assert sorted(collect_sorted_tuples(mixed, "doc_id", "copies"), key=str) == sorted(
        expected, key=str
    )


def test_mixture_is_independent_of_row_order_and_query_plan(spark, rows, weights, mix):
    with settings(spark, LARGE_DATA_CONF):
        reordered_mix = SourceMixture(
            table(spark, rows[::-1], DOCUMENT_SIZE_SCHEMA, partitions=2),
            col("tokens"),
            weights,
        )
    columns = ("doc_id", "rate", "copies")
    assert collect_sorted_tuples(
        reordered_mix.decisions(), *columns
    ) == collect_sorted_tuples(mix.decisions(), *columns)


def test_single_source_is_not_resampled(spark):
    docs = documents(spark, [(1, "a b\tc"), (2, None), (3, " "), (4, "x y " * 100_000)])
    decisions = SourceMixture(docs, word_count(), cycled_weights(docs)).decisions()
    assert collect_sorted_tuples(decisions, "size", "copies") == [
        (0, 1),
        (0, 1),
        (3, 1),
        (100_000, 1),
    ]


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, name) for name in ["b", None, "B", "é", "", "b"]]
    )
    assert collect_sorted_tuples(cycled_weights(docs)) == [
        ("", 1),
        ("B", 2),
        ("b", 3),
        ("é", 1),
        (None, 2),
    ]


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [])
    assert SourceMixture(docs, word_count(), cycled_weights(docs)).documents().isEmpty()
