"""Connected components and community detection on undirected edge lists (`a`, `b`).

Both use graph contraction: each iteration merges vertices into neighbours and materializes the
smaller graph. Every step is an aggregation or a many-to-one join, so hubs need no special handling.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from claimsieve.operators.lookup import attach, attach_all, with_membership_flag
from claimsieve.sources.workspace import run_concurrently, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(inline(directions), *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` and component `size` for each `vertex` of a materialized graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every vertex
    merges into the vertex with the lowest hash among itself and its neighbours. The expected number
    of iterations is logarithmic in the size of the graph, regardless of its diameter. A component
    is identified by its smallest vertex.
    """
    graph = symmetrize_edges(edges.select("a", "b", lit(1).alias("weight")))
    labels = _initial_labels(graph)
    for salt in itertools.count():
        if graph.isEmpty():
            break
        candidates = [
            struct(xxhash64(lit(salt), endpoint), col(endpoint).alias("to"))
            for endpoint in "ab"
        ]
        merges = graph.groupBy("a").agg(F.min(least(*candidates))["to"].alias("to"))
        graph, labels = _contract(graph, labels, materialize(merges))
        graph = graph.filter(_is_not_self_loop())
    components = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return attach(labels, materialize(components), "label").drop("label")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return the `community` for each `vertex` of a materialized graph with a `weight` per edge.

    Uses greedy modularity clustering (Clauset, Newman and Moore, 2004) with many merges per
    iteration. Each community picks the neighbour with the highest modularity gain (actual minus
    expected edge weight), and merges into it if that neighbour is larger and has not proposed a
    merge itself. Subtracting the expected weight keeps a hub from absorbing the whole graph. Every
    iteration merges some communities, until no merge has a positive gain. A community is
    identified by one of its vertices.
    """
    graph = symmetrize_edges(edges)
    labels = _initial_labels(graph)
    total_volume = graph.agg(F.sum("weight")).first()[0] or 1
    gain = (
        col("weight") - col("a_volume").cast("double") * col("b_volume") / total_volume
    )
    is_target_larger = (col("a_volume") < col("b_volume")) | (
        (col("a_volume") == col("b_volume")) & (xxhash64("a") < xxhash64("b"))
    )
    # The tie-breaker is symmetric, so the globally best edge is chosen by both of its endpoints.
    tie_break = xxhash64(least("a", "b"), greatest("a", "b"))
    best_edge = F.max(
        struct(
            gain, tie_break, col("b").alias("to"), is_target_larger.alias("is_upward")
        )
    )
    while True:
        volumes = materialize(graph.groupBy("a").agg(F.sum("weight").alias("a_volume")))
        edges_with_volumes = attach_all(
            graph, (volumes, ["a"]), (volumes.toDF("b", "b_volume"), ["b"])
        )
        proposals = materialize(
            edges_with_volumes.filter(_is_not_self_loop() & (gain > 0))
            .groupBy("a")
            .agg(best_edge.alias("best"))
            .filter("best.is_upward")
            .select("a", "best.to")
        )
        if proposals.isEmpty():
            break
        merge_sources = proposals.select(col("a").alias("to"))
        merges = (
            with_membership_flag(proposals, merge_sources, "to", "is_moving")
            .filter(~col("is_moving"))
            .select("a", "to")
        )
        graph, labels = _contract(graph, labels, merges)
    return labels.withColumnRenamed("label", "community")


def _is_not_self_loop() -> Column:
    return col("a") != col("b")


def _initial_labels(graph: DataFrame) -> DataFrame:
    return graph.select(col("a").alias("vertex"), col("a").alias("label")).distinct()


def _contract(
    graph: DataFrame, labels: DataFrame, merges: DataFrame
) -> list[DataFrame]:
    """Merge each vertex `a` in `merges` into its target `to`; return the new graph and labels."""

    def remap_vertices(df: DataFrame, *columns: str) -> DataFrame:
        remapped_df = attach_all(
            df, *[(merges.toDF(name, f"{name}_to"), [name]) for name in columns]
        )
        remapped_df = remapped_df.withColumns(
            {name: coalesce(f"{name}_to", name) for name in columns}
        )
        return remapped_df.select(*df.columns)

    contracted_graph = (
        remap_vertices(graph, "a", "b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    return run_concurrently(
        graph.sparkSession,
        lambda: materialize(contracted_graph),
        lambda: materialize(remap_vertices(labels, "label")),
    )
