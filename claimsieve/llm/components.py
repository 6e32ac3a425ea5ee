"""Connected components of an edge list (`a`, `b`) with 64-bit vertex ids, in few iterations."""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from claimsieve.operators.lookup import attach, attach_all
from claimsieve.sources.workspace import materialize


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each `vertex` of a materialized edge list with a `label` unique to its component.

    Each iteration hash-partitions the edges into groups of about `links_per_task`, regardless of
    degree skew, and finds each group's components locally. Each vertex is then merged into the
    lowest-hash vertex that any task connected it to, and the next iteration processes the remaining
    edges. As in randomised contraction, the iteration count is logarithmic for any graph diameter.
    """
    merges = []
    for salt in itertools.count():
        num_groups = max(1, math.ceil(links.count() / links_per_task))
        vertex_hashes = {f"{side}_draw": xxhash64(lit(salt), side) for side in "ab"}
        group_id = pmod(xxhash64(lit(salt), "a", "b"), lit(num_groups))
        candidate_labels = (
            links.withColumns({**vertex_hashes, "group": group_id})
            .groupBy("group")
            .applyInArrow(_label_local_components, "vertex long, label long, draw long")
        )
        labels = candidate_labels.groupBy("vertex").agg(
            min_by("label", "draw").alias("label")
        )
        merges.append(materialize(labels))
        if num_groups == 1:
            return functools.reduce(_apply_label_merges, merges)
        relabelled = attach_all(
            links, *[(merges[-1].toDF(side, f"{side}_to"), [side]) for side in "ab"]
        )
        endpoints = least("a_to", "b_to").alias("a"), greatest("a_to", "b_to").alias(
            "b"
        )
        links = materialize(
            relabelled.filter(col("a_to") != col("b_to")).select(*endpoints).distinct()
        )


def find_component_roots(num_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each vertex in `range(num_vertices)` to the smallest vertex id in its component."""
    root = np.arange(num_vertices)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _label_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"], links["b"]])
    hashes, first_indices, local_ids = np.unique(
        np.concatenate([links["a_draw"], links["b_draw"]]),
        return_index=True,
        return_inverse=True,
    )
    root = find_component_roots(len(hashes), *local_ids.reshape(2, -1))
    return pa.table(
        {
            "vertex": endpoints[first_indices],
            "label": endpoints[first_indices][root],
            "draw": hashes[root],
        }
    )


def _apply_label_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    joined = attach(labels, merges.toDF("label", "later"), "label")
    return materialize(
        joined.select("vertex", coalesce("later", "label").alias("label"))
    )
