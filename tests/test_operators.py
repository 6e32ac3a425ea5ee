"""Test DataFrame operators against brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, desc, explode, floor, lit

from claimsieve.operators import overlap, sampling
from claimsieve.operators.batches import split_by_range
from claimsieve.operators.graphs import connected_components, modularity_communities
from claimsieve.operators.lookup import attach, matching
from claimsieve.operators.numbering import (
    materialize_with_row_numbers,
    with_row_numbers,
    top_k_per_group,
)
from claimsieve.operators.overlap import overlap_graph, overlapping_pairs
from claimsieve.operators.quantiles import exact_quantiles
from claimsieve.sources.workspace import materialize
from tests.support.books import values
from tests.support.comparison import assert_same_table
from tests.support.session import LARGE_DATA_CONF, settings

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}


def make_dataframe(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.mark.parametrize("cell_limit", [1, 50, 250_000])
def test_quantiles_are_exact_at_any_grid_refinement_depth(spark, cell_limit):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(13, 1) for _ in range(1001)],
        "packed": [1e6 + rng.random() * 1e-3 for _ in range(500)],
        "adjacent doubles": [1 + step * 2**-52 for step in range(200)],
        "mostly one value": [275_000.0] * 300
        + [rng.uniform(0, 1e6) for _ in range(50)],
        "both signs": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(402)
        ],
        **{
            f"{n} values": [float(rng.randrange(5)) for _ in range(n)]
            for n in range(1, 9)
        },
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    rows += [
        ("spread", math.nan),
        ("spread", None),
        ("spread", math.inf),
        (None, 1.0),
        ("", None),
    ]
    df = make_dataframe(spark, rows, "g", "v")
    actual = exact_quantiles(df, ["g"], "v", PROBABILITIES, cell_limit=cell_limit)
    assert {
        name: (count, quantiles) for name, count, *quantiles in actual.collect()
    } == {
        name: (
            len(group),
            pytest.approx(np.quantile(group, [*PROBABILITIES.values()]), 1e-15, 0),
        )
        for name, group in groups.items()
    }


def test_quantiles_treat_weights_as_frequencies(spark):
    weighted_rows = [
        ("a", 1.0, 3_000_000_000),
        ("a", 2.0, 1),
        ("a", 4.0, 3_000_000_001),
    ]
    df = make_dataframe(spark, weighted_rows, "g", "v", "w")
    actual = exact_quantiles(df, ["g"], "v", {"median": 0.5}, weight="w")
    assert actual.collect() == [("a", 6_000_000_002, 3.0)]


@pytest.mark.parametrize(("look_up", "how"), [(attach, "left"), (matching, "inner")])
def test_salted_lookup_matches_plain_join(spark, look_up, how):
    """Cover three hot keys: 0 (in the lookup table), -1 (unmatched) and null."""
    key_expr = "array(0, -1, null, id % 500)[int(id % 4)] AS key"
    df = spark.range(40_000, numPartitions=9).selectExpr(key_expr, "id")
    lookup_df = materialize(
        spark.range(300).select(col("id").alias("key"), F.hash("id").alias("v"))
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(look_up(df, lookup_df, "key"), df.join(lookup_df, "key", how))


def test_row_numbers_follow_sort_order_across_partitions_and_duplicates(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), rng.choice([7, rng.randrange(200)])) for _ in range(600)
    ]
    df = make_dataframe(spark, rows, "g", "v").repartition(6)
    with settings(spark, LARGE_DATA_CONF):
        overall = with_row_numbers(df, desc("v")).select("position", "v").collect()
        grouped = (
            with_row_numbers(df, "v", within=["g"])
            .select("g", "position", "v")
            .collect()
        )
    assert sorted(overall) == list(
        enumerate(sorted((v for _, v in rows), reverse=True), 1)
    )
    assert sorted(grouped) == [
        (group, position, value)
        for group in "ab"
        for position, value in enumerate(sorted(v for g, v in rows if g == group), 1)
    ]


def test_top_k_keeps_at_most_k_rows_per_group(spark):
    df = make_dataframe(spark, [("a", 1), ("a", 3), ("a", 2), ("b", 9)], "g", "v")
    top_k_df = top_k_per_group(df, 2, "g", desc("v"))
    assert sorted(top_k_df.collect()) == [("a", 2, 2), ("a", 3, 1), ("b", 9, 1)]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    population_df = spark.range(50_000).withColumn(
        "stratum", (col("id") < 7).cast("int")
    )

    def collect_sample(df, seed):
        sample = sampling.exact_sample(
            df,
            ["id"],
            lambda n: ceil(n / 10),
            seed=seed,
            name="test",
            within=["stratum"],
        )
        return sorted(sample.select("stratum", "draw_no", "id").collect())

    sample = collect_sample(population_df, seed=1)
    assert [row[:2] for row in sample] == [(0, n) for n in range(1, 5001)] + [(1, 1)]
    assert len({row.id for row in sample}) == 5001
    assert np.mean([row.id for row in sample]) == pytest.approx(25_000, abs=1000)
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sample(population_df.repartition(3), seed=1) == sample
    assert collect_sample(population_df, seed=2) != sample


def test_seeded_shuffle_interleaves_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 70)
    keys = [-1] * 1000 + [-2] * 140 + list(range(2000))
    shuffled = sampling.seeded_shuffle(
        make_dataframe(spark, zip(keys), "key"), "key", seed=3
    )
    positions, shuffled_keys = zip(*values(shuffled, "position", "key", by="position"))
    assert positions == tuple(range(1, len(keys) + 1))
    assert Counter(shuffled_keys) == Counter(keys)
    assert abs(np.corrcoef(positions, shuffled_keys)[0, 1]) < 5 / math.sqrt(len(keys))
    assert max(len(list(run)) for _, run in itertools.groupby(shuffled_keys)) < 15


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF])
def test_materialized_row_numbers_match_for_small_and_large_data_plans(spark, plan):
    df = make_dataframe(spark, [(n % 3, -n) for n in range(90)], "group", "value")
    with settings(spark, plan):
        numbered = materialize_with_row_numbers(
            df, desc("value"), within=["group"]
        ).collect()
    assert sorted(numbered) == sorted((n % 3, -n, n // 3 + 1) for n in range(90))


def test_range_batches_are_ordered_and_preserve_all_rows(spark):
    df = make_dataframe(spark, zip([5, None, 1, 9, 9, 4]), "n")
    batches = [values(batch, "n", by="n") for batch in split_by_range(df, "n", 3)]
    assert batches == [[1], [4, 5], [None, 9, 9]]


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
def test_overlap_join_finds_every_pair(spark, min_shared):
    rng = random.Random(min_shared)
    members = {
        owner: {
            *rng.sample(range(40), rng.randrange(9)),
            *rng.sample([100, 101, 102], 2),
        }
        for owner in range(60)
    }
    memberships = make_dataframe(
        spark, [(o, m) for o, ids in members.items() for m in ids], "shop", "buyer"
    )
    overlaps = [
        (a, b, len(members[a] & members[b]))
        for a, b in itertools.combinations(members, 2)
    ]
    expected = [pair for pair in overlaps if pair[2] >= min_shared]
    assert expected
    assert (
        sorted(overlapping_pairs(memberships, "shop", "buyer", min_shared).collect())
        == expected
    )


def test_overlap_join_avoids_pair_explosion_on_members_shared_by_all_owners(spark):
    """Pairing all 200,000 owners would produce 20 billion rows."""
    members = array(lit(-1), lit(-2), floor(col("id") / 2))
    memberships = spark.range(200_000).select("id", explode(members).alias("member"))
    assert overlapping_pairs(memberships, "id", "member", 3).count() == 100_000


@pytest.mark.parametrize("most_hubs", [4, 64])
def test_overlaps_are_exact_with_blocks_and_hubs(spark, monkeypatch, most_hubs):
    monkeypatch.setattr(overlap, "_BLOCK_OWNERS", 8)
    monkeypatch.setattr(overlap, "_MOST_HUBS", most_hubs)
    rng = random.Random(most_hubs)
    members = {
        owner: {
            *rng.sample(range(-5, 0), rng.randrange(4)),
            owner // 3,
            100 + owner // 2,
        }
        for owner in range(120)
    }
    memberships = make_dataframe(
        spark, [(o, m) for o, ids in members.items() for m in ids], "shop", "buyer"
    )
    overlaps = [
        (a, b, len(members[a] & members[b]))
        for a, b in itertools.combinations(members, 2)
    ]
    expected = [pair for pair in overlaps if pair[2] >= 3]
    assert (
        sorted(overlapping_pairs(memberships, "shop", "buyer", 3).collect()) == expected
    )

    def find_components(pairs):
        components = {owner: frozenset([owner]) for owner in members}
        for a, b, *_ in pairs:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
        return components

    edges, degrees = overlap_graph(memberships, "shop", "buyer", 3)
    assert dict(degrees.collect()) == Counter(
        vertex for pair in expected for vertex in pair[:2]
    )
    assert find_components(edges.collect()) == find_components(expected)


@pytest.mark.parametrize("universal", [3, 5])
def test_overlap_graph_computes_clique_degrees_without_enumerating_all_edges(
    spark, universal
):
    members = array(*map(lit, range(-universal, 0)), floor(col("id") / 2))
    memberships = spark.range(20_000).select("id", explode(members).alias("member"))
    edges, degrees = overlap_graph(memberships, "id", "member", 3)
    assert edges.count() == 19_999
    assert degrees.groupBy("degree").count().collect() == [(19_999, 20_000)]


def test_connected_components_of_long_path_star_and_pair(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(leaf, 1050) for leaf in range(1000, 1050)]
    actual = connected_components(
        make_dataframe(spark, [*path, *star, (2001, 2000)], "a", "b")
    )
    assert values(actual, "vertex", "component", "size", by="vertex") == [
        (vertex, min_vertex, size)
        for min_vertex, size in ((0, 301), (1000, 51), (2000, 2))
        for vertex in range(min_vertex, min_vertex + size)
    ]


def test_communities_connected_by_hub_are_not_merged(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(vertex, 99, 2) for vertex in range(48)] + [(500, 500, 1)]
    community = dict(
        modularity_communities(
            make_dataframe(spark, edges, "a", "b", "weight")
        ).collect()
    )
    labels_per_clique = [{community[vertex] for vertex in clique} for clique in cliques]
    assert all(len(labels) == 1 for labels in labels_per_clique)
    assert len(set.union(*labels_per_clique)) == len(cliques)
    assert community[500] == 500
