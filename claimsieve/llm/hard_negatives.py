"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Two exact top-k searches run on shared lists: one for positives within each label, then one for
negatives within score bands derived from those positives. In both, anchors are partitioned into
blocks and each block is clustered once. Candidates are partitioned into shards, and each task
processes one block and one shard. Only the top-k results of each shard are merged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimsieve.llm.corpus import integer_divide, materialize_and_clean_up
from claimsieve.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    CandidateIndex,
    AnchorCluster,
    cluster_by_direction,
)
from claimsieve.operators.lookup import matching
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.sources.workspace import run_concurrently, materialize

_HIT_COLUMNS = ("serial", "band", "found_id", "score")


class TilingConfig(NamedTuple):
    """Approximate row counts per task and per cluster. These settings do not affect results."""

    block_anchors: int = 16_384
    shard_candidates: int = 16_384
    cluster_anchors: int = 64


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's `rank` and scores.

    Both inputs have a `vec_id`, a `label` of any primitive type and an integer `vector`. Candidates
    are ordered by descending score, their inner product with the anchor, with ties broken by the
    smaller id. An anchor's positives are the top `positives` candidates with its label. For each
    positive, the top `negatives` candidates with other labels are ranked from 1, considering only
    scores within `percent_range` (inclusive) of the positive's score. A positive that scores below
    0 therefore has no negatives.

    Rows with a null id, label, vector or vector element are dropped, and a candidate with the
    anchor's id is never returned. Short or empty vectors are zero-padded. Anchors are deduplicated,
    while duplicate candidates are ranked separately. Scores saturate at the limits of the 64-bit
    range. Other columns are ignored, and empty input returns no rows.
    """
    min_percent, max_percent = percent_range
    if (
        min(positives, negatives, *tiling) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "counts must be at least 1, and percent_range must rise within 0 to 100"
        )

    def build_negative_band(positive: Column) -> Column:
        score = positive["score"].cast("decimal(30, 0)")
        return _score_band(
            integer_divide(score * min_percent + 99, 100),
            integer_divide(score * max_percent, 100),
        )

    def mine_triplets() -> DataFrame:
        queries, valid_candidates = run_concurrently(
            anchors.sparkSession,
            lambda: _stored(_filter_valid_vectors(anchors).distinct()),
            lambda: _stored(_filter_valid_vectors(candidates)),
        )
        unbounded_bands = F.array(_score_band(lit(LOWEST), lit(HIGHEST)))
        positive_hits = _search_top_k(
            queries.withColumn("bands", unbounded_bands),
            valid_candidates,
            positives,
            tiling,
            True,
        )
        sorted_hits = sort_array(collect_list(struct("position", "found_id", "score")))
        positives_by_query = (
            positive_hits.filter(col("score") >= 0)
            .groupBy("serial")
            .agg(sorted_hits.alias("positives"))
        )
        queries = materialize(queries.join(positives_by_query, "serial"))
        with_bands = queries.withColumn(
            "bands", transform("positives", build_negative_band)
        ).drop("positives")
        negative_hits = _search_top_k(
            with_bands, valid_candidates, negatives, tiling, False
        )
        positive = col("positives")[col("band")]
        return negative_hits.join(queries, "serial").select(
            col("vec_id").alias("anchor_id"),
            positive["found_id"].alias("positive_id"),
            col("position").cast("int").alias("rank"),
            col("found_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            col("score").alias("negative_score"),
        )

    return materialize_and_clean_up(anchors.sparkSession, mine_triplets)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    label = make_valid_utf8(col("label").cast("string")).alias("label")
    typed = df.select(
        col("vec_id").cast("long"), label, col("vector").cast("array<long>")
    )
    return typed.dropna().filter(forall("vector", isnotnull))


def _stored(df: DataFrame) -> DataFrame:
    """Materialize `df` with a row id (`serial`) and a constant global scope column (`everyone`).

    Materializing the constant keeps it usable as a join key.
    """
    new_columns = {"serial": monotonically_increasing_id(), "everyone": lit("")}
    return materialize(df.withColumns(new_columns))


def _score_band(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig,
    same_label: bool,
) -> DataFrame:
    """Return the top `k` hits (`found_id`, `score`, `position`) per anchor `serial` and `band`.

    Rows are compared within a scope, either their label or the whole table. Each scope is
    partitioned according to its own size, so a skewed label does not produce larger tasks.
    """
    scope = col("label" if same_label else "everyone")
    anchors = anchors.withColumn("scope", scope)
    candidates = candidates.withColumn("scope", scope)
    scope_rows = anchors.select("scope", lit(True).alias("asks"))
    scope_rows = scope_rows.union(candidates.select("scope", lit(False)))
    partition_counts = scope_rows.groupBy("scope").agg(
        ceil(count_if("asks") / tiling.block_anchors).alias("blocks"),
        ceil(count_if(~col("asks")) / tiling.shard_candidates).alias("shards"),
    )
    partition_counts = materialize(
        partition_counts.filter(least("blocks", "shards") > 0)
    )

    def assign_clusters(block: pa.Table) -> pa.Table:
        cluster_ids = cluster_by_direction(
            _to_padded_matrix(block["vector"]), tiling.cluster_anchors
        )
        return block.append_column("cluster", pa.array(cluster_ids, pa.int64()))

    blocks = matching(anchors, partition_counts, "scope").withColumn(
        "block", _hash_partition_id("blocks")
    )
    clustered_schema = StructType(list(blocks.schema)).add("cluster", "long")
    blocks = blocks.groupBy("scope", "block").applyInArrow(
        assign_clusters, clustered_schema
    )
    shards = matching(candidates, partition_counts, "scope").withColumn(
        "shard", _hash_partition_id("shards")
    )
    tile_keys = ("scope", "block", "shard")
    tile_hits = (
        blocks.withColumn("shard", _explode_partition_ids("shards"))
        .groupBy(*tile_keys)
        .cogroup(
            shards.withColumn("block", _explode_partition_ids("blocks")).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, same_label),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
    )
    keyed_hits = tile_hits.withColumn("asked", struct("serial", "band"))
    return top_k_per_group(keyed_hits, k, "asked", desc("score"), "found_id").drop(
        "asked"
    )


def _hash_partition_id(count_column: str) -> Column:
    return pmod(xxhash64("serial"), col(count_column))


def _explode_partition_ids(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    results = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        labels = block["label"].unique()

        def get_exclusion_keys(table: pa.Table) -> np.ndarray:
            label_keys = (
                []
                if same_label
                else [pc.index_in(table["label"], labels).fill_null(-1)]
            )
            return np.column_stack(
                [key.to_numpy() for key in [table["vec_id"], *label_keys]]
            )

        # Dimensions present on only one side do not contribute to the inner product.
        width = min(
            _max_list_length(block["vector"]), _max_list_length(shard["vector"])
        )
        candidate_index = CandidateIndex(
            _to_padded_matrix(shard["vector"], width), get_exclusion_keys(shard)
        )
        anchor_arrays = (
            _to_padded_matrix(block["vector"], width),
            get_exclusion_keys(block),
            *_band_bounds(block["bands"]),
        )
        serials = block["serial"].to_numpy()
        cluster_ids = block["cluster"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        for cluster_id in np.unique(cluster_ids):
            members = np.flatnonzero(cluster_ids == cluster_id)
            hits = candidate_index.walk(
                AnchorCluster(*[array[members] for array in anchor_arrays]), k
            )
            results.append(
                [
                    serials[members[hits.anchors]],
                    hits.bands,
                    candidate_ids[hits.rows],
                    hits.scores,
                ]
            )
    return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(results))))


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()


def _presence_mask(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a boolean mask of which of the first `width` positions exist in each list."""
    return np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width` (default: the longest)."""
    width = _max_list_length(vectors) if width is None else width
    matrix = np.zeros((len(vectors), width), np.int64)
    if width:
        matrix[_presence_mask(vectors, width)] = pc.list_flatten(
            pc.list_slice(vectors, 0, width)
        )
    return matrix


def _band_bounds(bands: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of each anchor's score bands, padded with empty bands."""
    is_present = _presence_mask(bands, _max_list_length(bands))
    bounds = pc.list_flatten(bands)
    lows = np.full(is_present.shape, HIGHEST)
    highs = np.full(is_present.shape, LOWEST)
    lows[is_present], highs[is_present] = pc.struct_field(
        bounds, "low"
    ), pc.struct_field(bounds, "high")
    return lows, highs
