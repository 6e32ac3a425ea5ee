"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order index.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range
of that order and stores the bits common to its fingerprints as a `mask` and a `pattern` (Tang et
al., 2015). The join traverses pairs of nodes top-down, accumulates the differing bits found at each
level, and prunes a pair and its subtrees once the distance exceeds the threshold.

The upper levels are tables joined by Spark. Below them are fixed-size pages, whose internal levels
are built and traversed within a task. A large cluster of similar fingerprints just fills more pages.

The index is built several times, each copy with different leading bit blocks, called its `anchor`.
Two fingerprints within the threshold match on at least one anchor, so each copy also prunes pairs
that differ in its anchor bits. This keeps the traversal near the diagonal.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from claimsieve.llm.components import find_component_roots
from claimsieve.llm.corpus import integer_divide
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.sources.workspace import materialize

_FINGERPRINT_BITS = 64
_UPPER_FAN_OUT = 32
_PAGE_FAN_OUT = 4
_MAX_ANCHOR_BLOCKS = 3

# Node masks and patterns for each level, from the page root down to individual fingerprints.
Levels = list[tuple[np.ndarray, np.ndarray]]


def spanning_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Each page pair
    yields fewer edges than it has fingerprints, so cliques are never enumerated.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS - _MAX_ANCHOR_BLOCKS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - _MAX_ANCHOR_BLOCKS}"
        )
    page_count = math.ceil(fingerprints.count() / page_size)
    pages = materialize(
        _build_pages(
            fingerprints, _bit_permutations(max_distance, page_count), page_size
        )
    )
    pairs = _candidate_page_pairs(pages.drop("members"), page_count, max_distance)
    for side in "ab":
        side_pages = pages.select("anchor", "node", "members").toDF(
            "anchor", side, f"{side}_members"
        )
        pairs = pairs.join(side_pages, ["anchor", side])
    return pairs.mapInArrow(
        lambda batches: _generate_edges(batches, max_distance), "a long, b long"
    )


def with_gray_rank(df: DataFrame, code_column: str) -> DataFrame:
    """Add a `rank` column that sorts `code_column` in reflected binary Gray code order."""
    df = df.withColumn("rank", col(code_column))
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift)))
    return df.withColumn("rank", rank.bitwiseXOR(lit(-(2**63))))


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, anchor_mask: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs from two pages within `max_distance` that match on `anchor_mask`."""
    page_size = max(len(left), len(right))
    a_child, b_child = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)
    a, b = np.zeros(1, int), np.zeros(1, int)
    compared_masks = np.zeros(1, np.uint64)
    distances = np.zeros(1, np.uint8)
    for (a_masks, a_bits), (b_masks, b_bits) in zip(
        _build_levels(left, page_size), _build_levels(right, page_size)
    ):
        a = a[:, None] * _PAGE_FAN_OUT + a_child
        b = b[:, None] * _PAGE_FAN_OUT + b_child
        parent, child = np.nonzero((a < len(a_masks)) & (b < len(b_masks)))
        a, b = a[parent, child], b[parent, child]
        shared_masks = a_masks[a] & b_masks[b]
        new_diff_bits = (a_bits[a] ^ b_bits[b]) & shared_masks & ~compared_masks[parent]
        distances = distances[parent] + np.bitwise_count(new_diff_bits)
        is_candidate = (distances <= max_distance) & (
            new_diff_bits & np.uint64(anchor_mask) == 0
        )
        a = a[is_candidate]
        b = b[is_candidate]
        compared_masks = shared_masks[is_candidate]
        distances = distances[is_candidate]
    return a, b


def _bit_permutations(max_distance: int, page_count: int) -> list[Column]:
    """Return each index copy's `anchor` mask and `code`, the fingerprint with anchor bits first.

    With `max_distance + n` blocks, two fingerprints within the threshold match on at least `n`.
    A larger `n` needs more copies, and is chosen when the anchor would otherwise have fewer
    possible values than there are pages.
    """
    num_anchor_blocks = 1
    while (
        num_anchor_blocks < _MAX_ANCHOR_BLOCKS
        and 2
        ** (_FINGERPRINT_BITS * num_anchor_blocks // (max_distance + num_anchor_blocks))
        < page_count
    ):
        num_anchor_blocks += 1
    num_blocks = max_distance + num_anchor_blocks
    blocks = [
        range(
            _FINGERPRINT_BITS * n // num_blocks,
            _FINGERPRINT_BITS * (n + 1) // num_blocks,
        )
        for n in range(num_blocks)
    ]
    permutations = []
    for anchor_blocks in itertools.combinations(blocks, num_anchor_blocks):
        code = lit(0).cast("long")
        for block in [
            *anchor_blocks,
            *[other for other in blocks if other not in anchor_blocks],
        ]:
            bits = shiftrightunsigned(
                col("fingerprint").bitwiseAND(_block_mask(block)), block.start
            )
            code = shiftleft(code, len(block)).bitwiseOR(bits)
        permutations.append(
            struct(_block_mask(*anchor_blocks).alias("anchor"), code.alias("code"))
        )
    return permutations


def _block_mask(*blocks: range) -> Column:
    unsigned = sum(1 << bit for block in blocks for bit in block)
    return lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _build_pages(
    fingerprints: DataFrame, permutations: list[Column], page_size: int
) -> DataFrame:
    """Return one page per `anchor` and `node`: Gray-ordered `members` and their bitwise AND and OR."""
    copies = fingerprints.select("fingerprint", inline(array(*permutations)))
    copies = with_gray_rank(copies, "code")
    ordered = with_row_numbers(copies.drop("code"), "rank", within=["anchor"])
    members = sort_array(collect_list(struct("position", "fingerprint")))["fingerprint"]
    return ordered.groupBy(
        "anchor", integer_divide(col("position") - 1, page_size).alias("node")
    ).agg(
        bit_and("fingerprint").alias("all"),
        bit_or("fingerprint").alias("any"),
        members.alias("members"),
    )


def _candidate_page_pairs(
    nodes: DataFrame, nodes_per_anchor: int, max_distance: int
) -> DataFrame:
    """Return this level's node pairs `a` <= `b` that may contain members within `max_distance`."""
    if nodes_per_anchor <= 1:
        return nodes.select("anchor", col("node").alias("a"), col("node").alias("b"))
    parent_id = integer_divide(col("node"), _UPPER_FAN_OUT)
    parents = nodes.groupBy("anchor", parent_id.alias("node")).agg(
        bit_and("all").alias("all"), bit_or("any").alias("any")
    )
    pairs = _candidate_page_pairs(
        materialize(parents), math.ceil(nodes_per_anchor / _UPPER_FAN_OUT), max_distance
    )
    pairs = pairs.toDF("anchor", "a_parent", "b_parent")
    for side in "ab":
        children = nodes.select("anchor", parent_id, "node", "all", "any")
        children = children.toDF(
            "anchor", f"{side}_parent", side, f"{side}_all", f"{side}_any"
        )
        pairs = pairs.join(children, ["anchor", f"{side}_parent"])
    a_only_bits = col("a_all").bitwiseAND(bitwise_not("b_any"))
    diff_bits = a_only_bits.bitwiseOR(col("b_all").bitwiseAND(bitwise_not("a_any")))
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(col("anchor")) == 0
    )
    return pairs.filter((col("a") <= col("b")) & is_candidate).select(
        "anchor", "a", "b"
    )


def _build_levels(members: np.ndarray, size: int) -> Levels:
    """Build a page's index levels, to the depth required for a page of `size` members."""
    and_bits, or_bits, levels = members, members, []
    while not levels or size > 1:
        levels.insert(0, (~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), _PAGE_FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        size = math.ceil(size / _PAGE_FAN_OUT)
    return levels


def _generate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        anchor_masks = batch["anchor"].to_numpy().view(np.uint64)
        for anchor_mask, *pages in zip(
            anchor_masks, batch["a_members"], batch["b_members"]
        ):
            left, right = [page.values.to_numpy().view(np.uint64) for page in pages]
            a, b = find_hamming_pairs(left, right, max_distance, anchor_mask)
            endpoints = np.stack([left[a], right[b]])[:, left[a] != right[b]]
            vertices, vertex_indices = np.unique(endpoints.ravel(), return_inverse=True)
            roots = vertices[
                find_component_roots(len(vertices), *vertex_indices.reshape(2, -1))
            ]
            edges.append(np.stack([roots, vertices])[:, roots != vertices])
        a, b = np.concatenate(edges, axis=1).astype(np.int64)
        yield pa.record_batch({"a": a, "b": b})
