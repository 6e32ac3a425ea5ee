"""Test top-k search against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm.topk import SortedListReader, quantize, top_inner_products
from tests.llm.support import (
    sort_nulls_last,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, tuple(v))
            for vec_id, v in rows
            if None not in (vec_id, v) and None not in v
        ]

    top_k = []
    for query_id, query in set(drop_nulls(queries)):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        top_k += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sort_nulls_last(top_k)


def test_results_are_exact_across_shards_and_blocks_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-9, 9) for _ in range(6)]) for n in range(300)]
    rows += [(n, [5, 5, 5, -5, 0, 1]) for n in range(300, 450)]
    rows += [
        (None, [9] * 6),
        (460, None),
        (470, [1, None]),
        (480, []),
        (490, [9] * 500),
    ]
    rows += [
        (500, [0] * 6),
        (510, [2**31 - 1, 3]),
        (511, [2**31 - 1, 4]),
        rows[10],
        rows[11],
    ]
    vectors_df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, 4, shard_rows=100, block_rows=20
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(
        [r for r in rows if (r[0] or 0) % 10 == 0], rows, 4
    )


def test_fewer_candidates_than_k_and_empty_tables(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert collect_sorted_tuples(top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_inner_products(vectors_df, empty_df).isEmpty()
        and top_inner_products(empty_df, empty_df).isEmpty()
    )


def test_empty_vectors_score_zero(spark):
    vectors_df = table(spark, [(n, []) for n in range(4)], VECTOR_SCHEMA)
    assert collect_sorted_tuples(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 1)
    ) == [(0, 1, 1, 0)]


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = table(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], VECTOR_SCHEMA
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]


def test_scan_terminates_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(0).integers(-10, 10, (2000, 8))
    vectors[[5, 900, 1999]] += 100
    query = np.ones((1, 8), np.int64)
    reader = SortedListReader(np.argsort(vectors, axis=0), np.sort(vectors, axis=0))
    candidate_mask, _ = reader.contenders(
        query, np.ones((1, 2000), bool), np.array([-np.inf]), 3
    )
    indices = np.flatnonzero(candidate_mask)
    assert indices.tolist() == [5, 900, 1999] and reader.depth < 100
    assert reader.exact_scores(query, indices).tolist() == [
        vectors[indices].sum(axis=1).tolist()
    ]


def test_lower_bound_from_another_shard_prunes_only_its_own_query():
    vectors = np.random.default_rng(0).integers(-10, 10, (2000, 8))
    reader = SortedListReader(np.argsort(vectors, axis=0), np.sort(vectors, axis=0))
    queries = np.ones((2, 8), np.int64)
    lower_bounds = np.array([500.0, -np.inf])
    candidate_mask, stop_depths = reader.contenders(
        queries, np.ones((2, 2000), bool), lower_bounds, 3
    )
    assert not candidate_mask[0].any() and stop_depths[0] < 100 < stop_depths[1]
    assert candidate_mask[1, np.argsort(-vectors.sum(axis=1))[:3]].all()


@pytest.mark.parametrize(
    "embedding, expected",
    [
        ([0.5, -0.001], [128, -1]),
        ([], []),
        ([math.nan], None),
        ([-math.inf], None),
        ([None], None),
    ],
)
def test_quantize_rounds_down_and_rejects_non_finite_values(spark, embedding, expected):
    vector = quantize(lit(embedding).cast("array<float>"))
    assert spark.range(1).select(vector).first()[0] == expected
