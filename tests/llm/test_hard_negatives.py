"""Test hard-negative mining against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimsieve.llm.hard_negatives import TilingConfig, mine_hard_negatives
from claimsieve.llm.queries import training_triples
from claimsieve.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    CandidateIndex,
    AnchorCluster,
    cluster_by_direction,
)
from tests.llm.support import sort_nulls_last, table, collect_sorted_tuples
from tests.support.session import LARGE_DATA_CONF, settings

SCHEMA = "vec_id long, label int, vector array<long>"


def reference_hard_negatives(rows, every, positives=5, negatives=10):
    rows = [
        (*row[:2], tuple(row[2]))
        for row in rows
        if None not in row and None not in row[2]
    ]
    triples = []
    for anchor_id, anchor_label, anchor_vector in {
        row for row in rows if row[0] % every == 0
    }:
        scored = sorted(
            (
                -max(
                    LOWEST,
                    min(sum(a * b for a, b in zip(anchor_vector, vector)), HIGHEST),
                ),
                vec_id,
                label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        negative_candidates = [
            (vec_id, -score) for score, vec_id, label in scored if label != anchor_label
        ]
        positive_candidates = [
            (vec_id, -score) for score, vec_id, label in scored if label == anchor_label
        ]
        for positive_id, positive_score in positive_candidates[:positives]:
            hard_negatives = [
                item
                for item in negative_candidates
                if 30 * positive_score <= 100 * item[1] <= 90 * positive_score
            ][:negatives]
            for rank, (negative_id, negative_score) in enumerate(hard_negatives, 1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sort_nulls_last(triples)


def make_clustered_vectors(num_vectors, num_clusters, spread, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-100, 100, (num_clusters, 16))
    noise = rng.integers(-spread, spread, (num_vectors, 16))
    return centroids[rng.integers(num_clusters, size=num_vectors)] + noise


def collect_hard_negatives(spark, rows, every, **options):
    vectors = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS serial", "2 AS bands", "3 AS scope"
    )
    return collect_sorted_tuples(
        mine_hard_negatives(vectors.filter(f"vec_id % {every} = 0"), vectors, **options)
    )


def test_triples_match_brute_force_regardless_of_tiling(spark):
    vectors = make_clustered_vectors(900, 12, 25, seed=1).tolist()
    rows = [(n, 0 if n % 3 else n % 7, vector) for n, vector in enumerate(vectors)]
    expected = reference_hard_negatives(rows, 10)
    assert len(expected) > 3_000 and collect_hard_negatives(spark, rows, 10) == expected
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_hard_negatives(spark, rows, 10, tiling=TilingConfig(25, 200, 4))
            == expected
        )


def test_ties_duplicates_and_edge_cases_match_brute_force(spark):
    small_vectors = np.random.default_rng(2).integers(-3, 4, (500, 3)).tolist()
    rows = [
        (n, n % 4, [3, 2, 1] if n % 3 == 0 else vector)
        for n, vector in enumerate(small_vectors)
    ]
    rows += [rows[5], rows[5], rows[7], (-5, 1, [0, 0, 0]), (505, 2, []), (510, 3, [9])]
    rows += [(515, 0, [1, 1, 1, 50]), (520, 8, [1, 1, 1])]
    rows += [(525, 9, [2, 0, 0]), (526, 9, [-2, 0, 0])]
    rows += [
        (None, 1, [9, 9, 9]),
        (530, None, [9, 9, 9]),
        (535, 1, None),
        (540, 1, [9, None, 9]),
    ]
    options = {"positives": 3, "negatives": 4}
    assert collect_hard_negatives(
        spark, rows, 5, **options
    ) == reference_hard_negatives(rows, 5, **options)


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30 + 1
    rows = [
        (0, 0, [large_value, 1]),
        (1, 0, [large_value, 0]),
        (2, 1, [large_value // 2, 1]),
        (3, 1, [large_value // 2, 2]),
    ]
    rows += [(4, 0, [2**62, 0]), (5, 1, [2**32, 7])]
    assert (
        collect_hard_negatives(spark, rows, 100)
        == reference_hard_negatives(rows, 100)
        != []
    )


def test_search_on_tight_clusters_terminates_early_with_exact_top_k():
    vectors = make_clustered_vectors(8_000, 20, 8, seed=3)
    ids = np.arange(len(vectors))[:, None]
    index = CandidateIndex(vectors, ids)
    cluster_ids = cluster_by_direction(vectors[:400], 8)
    num_dot_products = 0
    for cluster_id in np.unique(cluster_ids):
        members = np.flatnonzero(cluster_ids == cluster_id)
        scores = vectors[members] @ vectors.T
        order, bounds = index.shared_list(vectors[members])
        norms = np.linalg.norm(vectors[members], axis=1)
        assert (scores[:, order] <= np.outer(norms, bounds)).all()
        score_limits = [
            np.full((len(members), 1), limit) for limit in (LOWEST, HIGHEST)
        ]
        hits = index.walk(
            AnchorCluster(vectors[members], ids[members], *score_limits), 5
        )
        scores[np.arange(len(members)), members] = -(10**9)
        assert (
            hits.rows.tolist()
            == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
        )
        num_dot_products += hits.products
    assert num_dot_products < 0.2 * 400 * len(vectors)


def test_non_finite_embeddings_are_excluded(spark):
    rows = [(0, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.501]), (3, 1, [float("nan")])]
    rows += [(4, 0, [float("inf")]), (100, 1, [None])]
    embeddings = table(spark, rows, "vec_id long, label int, embedding array<float>")
    assert collect_sorted_tuples(training_triples(embeddings)) == [
        (0, 1, 1, 2, 256 * 256, 256 * 128)
    ]
    assert collect_sorted_tuples(training_triples(embeddings.filter(lit(False)))) == []


def test_rejects_empty_percent_range(spark):
    with pytest.raises(ValueError, match="percent_range"):
        collect_hard_negatives(spark, [], 1, percent_range=(90, 30))
