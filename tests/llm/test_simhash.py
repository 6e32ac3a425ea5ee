"""Test SimHash fingerprints, the Gray code index and near-duplicate groups against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from claimsieve.llm.components import connected_components
from claimsieve.llm.gray_index import find_hamming_pairs, spanning_links, with_gray_rank
from claimsieve.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    components,
    documents,
    sort_nulls_last,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def make_clustered_fingerprints(seed):
    """Generate fingerprints from bit-flip random walks, one dense cluster and boundary values."""
    rng, fingerprints = random.Random(seed), {0, 1, 2**64 - 1, 2**63, 2**63 - 1}

    def flip_bits(bits, max_flips):
        return bits ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    for _ in range(60):
        bits = rng.getrandbits(64)
        fingerprints |= {bits := flip_bits(bits, 5) for _ in range(6)}
    return [
        to_signed_int64(fp)
        for fp in fingerprints | {flip_bits(bits, 4) for _ in range(200)}
    ]


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = table(
        spark, [(to_signed_int64(n << 58),) for n in range(64)], "code long"
    )
    ordered = [
        row.code for row in with_gray_rank(codes_df, "code").orderBy("rank").collect()
    ]
    assert ordered[0] == 0 and all(
        hamming_distance(*pair) == 1 for pair in itertools.pairwise(ordered)
    )


@pytest.mark.parametrize(
    "left_size, right_size", [(1, 1), (1, 300), (257, 64), (500, 500)]
)
def test_hamming_pairs_match_brute_force(left_size, right_size):
    fingerprints = np.sort(np.array(make_clustered_fingerprints(1)).view(np.uint64))
    left = fingerprints[:left_size]
    right = fingerprints[:right_size]
    expected = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 3)
    assert sorted(zip(*find_hamming_pairs(left, right, 3))) == sorted(zip(*expected))


@pytest.mark.parametrize("limit, page_size", [(3, 8), (0, 1024), (12, 8)])
def test_spanning_links_preserve_connected_components(spark, limit, page_size):
    fingerprints = make_clustered_fingerprints(2)
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = collect_sorted_tuples(spanning_links(fingerprints_df, limit, page_size))
    expected = components(fingerprints, find_near_duplicate_pairs(fingerprints, limit))
    assert components(fingerprints, edges) == expected


def test_connected_components_are_complete_with_few_edges_per_task(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(-1, -n) for n in range(2, 90)]
        + [(500, 501)]
    )
    labels = dict(
        connected_components(table(spark, edges, "a long, b long"), 40).collect()
    )
    expected = components({*itertools.chain(*edges)}, edges)
    assert labels.keys() == expected.keys()
    assert len({(labels[vertex], expected[vertex]) for vertex in labels}) == 3
    assert len(set(labels.values())) == 3


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(3000, 0)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " end",
        generate_text(70_000, 1),
        "É b",
        "é b",
        "a b",
        "one",
    ]
    texts += [
        None,
        "",
        " \t\n",
        *[generate_text(40, seed) for seed in range(30)],
        *["copy of it"] * 30,
    ]
    base_rows = [(100 - n, text) for n, text in enumerate(texts)]
    return base_rows + [
        base_rows[2],
        (None, "one"),
        (None, "nameless"),
        (99, "an id used twice"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = components(fingerprints, find_near_duplicate_pairs(set(fingerprints), 3))
    ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_root[roots[fp]] += [] if doc_id is None else [doc_id]
    expected = [
        (r[0], fp, min(ids_by_root[roots[fp]], default=None))
        for r, fp in zip(rows, fingerprints)
    ]
    assert expected[0][2] == 98

    docs_df = with_clashing_columns(documents(spark, rows))
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(near_duplicate_groups(docs_df)) == sort_nulls_last(
            expected
        )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_nulls_last(
        (min(ids, default=None),) for ids in ids_by_root.values()
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
