"""An exact set overlap join, and the graph of sets that share a minimum number of members."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from claimsieve.operators.graphs import symmetrize_edges
from claimsieve.operators.lookup import matching
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.sources.workspace import run_concurrently, materialize

# A member's owners are split into blocks of about this size, which are paired in separate tasks.
_BLOCK_OWNERS = 128

# Maximum number of members treated as hubs, among those with more owners than fit in one block.
_MOST_HUBS = 64


def overlapping_pairs(
    links: DataFrame, owner_col: str, member_col: str, min_shared: int
) -> DataFrame:
    """Return owner pairs `a` < `b` with at least `min_shared` common members, counted in `shared`.

    `links` is a materialized table of distinct, non-null (owner, member) rows.

    A naive self-join would be quadratic for a member that nearly every owner has. Prefix filtering
    (Chaudhuri, Ganti and Kaushik, 2006) avoids that without losing any pairs. Each owner's
    `min_shared - 1` most frequent members form its suffix, and the rest form its prefix. The rarest
    member shared by a qualifying pair is in both prefixes, so candidates are generated from
    prefixes only. Suffix members are counted afterwards, with a fixed number of lookups per
    candidate. If a frequent member remains in the prefixes, its candidates are generated block by
    block across many tasks.
    """
    shared_links, _ = _filter_shared_members(links, owner_col, member_col)
    return _non_hub_pairs(shared_links, min_shared, is_hub=lit(False))


def overlap_graph(
    links: DataFrame, owner_col: str, member_col: str, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized edges with the connectivity of `overlapping_pairs`, and owner degrees.

    A few hubs (members with very many owners) can turn all their owners into a clique. Owners with
    the same hubs are therefore grouped into an equivalence class, whose pairs are counted instead
    of enumerated. Only class pairs, and owner pairs not linked by hubs alone, are generated.
    """
    shared_links, member_frequencies = _filter_shared_members(
        links, owner_col, member_col
    )
    hub_candidates = member_frequencies.filter(col("reach") > _BLOCK_OWNERS).orderBy(
        desc("reach"), "member"
    )
    is_hub = col("member").isin(
        [row["member"] for row in hub_candidates.take(_MOST_HUBS)]
    )
    pairs, (class_edges, class_degrees) = run_concurrently(
        links.sparkSession,
        lambda: materialize(
            _non_hub_pairs(shared_links, min_shared, is_hub).select("a", "b")
        ),
        lambda: _class_graph(shared_links.filter(is_hub), min_shared),
    )
    partial_degrees = class_degrees.union(symmetrize_edges(pairs).select("a", lit(1)))
    degrees = partial_degrees.groupBy("vertex").agg(F.sum("degree").alias("degree"))
    return materialize(pairs.union(class_edges)), degrees.filter(col("degree") > 0)


def _filter_shared_members(
    links: DataFrame, owner_col: str, member_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the links of members with multiple owners, and each such member's owner count."""
    links = links.select(col(owner_col).alias("owner"), col(member_col).alias("member"))
    member_frequencies = (
        links.groupBy("member").agg(count("*").alias("reach")).filter(col("reach") > 1)
    )
    member_frequencies = materialize(member_frequencies)
    return (
        materialize(matching(links, member_frequencies, "member")),
        member_frequencies,
    )


def _non_hub_pairs(
    shared_links: DataFrame, min_shared: int, is_hub: Column
) -> DataFrame:
    """Return the overlapping pairs, excluding those that share at least `min_shared` hubs."""
    is_frequent = is_hub | (col("position") < min_shared)
    suffixes = materialize(
        top_k_per_group(
            shared_links, min_shared + _MOST_HUBS, "owner", desc("reach"), "member"
        )
        .groupBy("owner")
        .agg(
            collect_list(when(is_frequent, col("member"))).alias("aside"),
            collect_list(when(is_hub, col("member"))).alias("hubs"),
            count("*").alias("members"),
        )
        .filter(col("members") >= min_shared)
        .drop("members")
    )
    is_in_suffix = array_contains("aside", col("member"))
    prefix_links = materialize(
        matching(shared_links, suffixes, "owner").filter(~is_in_suffix)
    )
    candidates = materialize(
        generate_owner_pairs(prefix_links, "aside", "hubs")
        .filter(size(array_intersect("a_hubs", "b_hubs")) < min_shared)
        .groupBy("a", "b", array_union("a_aside", "b_aside").alias("unchecked"))
        .agg(count("*").alias("shared"))
    )
    links = shared_links.select("owner", "member")
    suffix_matches = (
        candidates.select("a", "b", explode("unchecked").alias("member"))
        .join(links.withColumnRenamed("owner", "a"), ["a", "member"], "left_semi")
        .join(links.withColumnRenamed("owner", "b"), ["b", "member"], "left_semi")
        .select("a", "b", lit(1).alias("shared"))
    )
    return (
        candidates.select("a", "b", "shared")
        .unionByName(suffix_matches)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def generate_owner_pairs(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Generate the owner pairs `a` < `b` of each `member`, distributed evenly across partitions.

    `reach` is an upper bound on a member's owner count. The number of partitions is fixed because
    adaptive query execution would otherwise coalesce them based on their small input size.
    """
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = least(
        ceil(col("reach") / _BLOCK_OWNERS),
        lit(math.ceil(4 * math.sqrt(num_partitions))),
    )
    owner_block = pmod(xxhash64("owner"), num_blocks)
    all_blocks = explode(sequence(lit(0).cast("long"), num_blocks - 1))
    join_keys = ["member", "row", "column"]

    def build_join_side(
        alias: str, row_block: Column, column_block: Column
    ) -> DataFrame:
        df = links.select("member", row_block, column_block, "owner", *extra_cols)
        df = df.toDF(
            *join_keys, alias, *[f"{alias}_{col_name}" for col_name in extra_cols]
        )
        return df.repartition(num_partitions, *join_keys)

    return (
        build_join_side("a", owner_block, all_blocks)
        .join(build_join_side("b", all_blocks, owner_block), join_keys)
        .filter(col("a") < col("b"))
    )


def _class_graph(hub_links: DataFrame, min_shared: int) -> tuple[DataFrame, DataFrame]:
    """Return edges and degrees for owners linked by hubs alone.

    Each equivalence class is identified by its smallest owner, the `head`.
    """
    hubs = sort_array(collect_list("member")).alias("hubs")
    owners = materialize(
        hub_links.groupBy("owner").agg(hubs).filter(size("hubs") >= min_shared)
    )
    if owners.isEmpty():
        empty_degrees = owners.select("owner", lit(0)).toDF("vertex", "degree")
        return owners.select("owner", "owner"), empty_degrees
    classes = materialize(
        owners.groupBy("hubs").agg(
            F.min("owner").alias("head"), count("*").alias("size")
        )
    )
    class_links = classes.select("head", explode("hubs").alias("hub"))
    pairs = materialize(
        overlapping_pairs(class_links, "head", "hub", min_shared).select("a", "b")
    )
    class_sizes = classes.select(col("head").alias("b"), "size")
    adjacent_classes = matching(symmetrize_edges(pairs), class_sizes, "b")
    degrees = materialize(
        classes.select("head", (col("size") - 1).alias("degree"))
        .union(adjacent_classes.select("a", "size"))
        .groupBy("head")
        .agg(F.sum("degree").alias("degree"))
    )
    owner_classes = materialize(
        matching(owners, classes, "hubs").select("owner", "head")
    )
    edges = owner_classes.filter(col("owner") != col("head")).union(pairs)
    return edges, matching(owner_classes, degrees, "head").select(
        col("owner").alias("vertex"), "degree"
    )
