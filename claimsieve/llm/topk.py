"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Candidates are split into shards, and each shard is materialized as one sorted list per dimension.
Lists are scanned sequentially, inward from both ends, since a negative query component favours the
low end. An unread component lies between the last two values read, which gives every score a lower
and an upper bound (Fagin, Lotem and Naor, 2003). A query stops scanning a shard when no candidate
outside its top k has an upper bound that reaches the k-th lower bound. The remaining candidates are
then scored exactly, and Spark merges the results.

Every query first searches one shard, whose k-th score is a pruning threshold for the other shards.
Each task searches a few of those for a block of queries, raising the thresholds after each shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import materialize_and_clean_up
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.sources.workspace import materialize

_QUERIES_PER_BATCH = 64
_SHARDS_PER_TASK = 4

# A reader uses about 200 bytes per component, so shards of high-dimensional vectors get fewer rows.
_MAX_SHARD_CELLS = 2**20

# Each list holds row indices in sorted order and run-length encoded values. Ids are dimension -1.
_LISTS_SCHEMA = (
    "shard int, dimension int, rows array<int>, values array<long>, counts array<int>"
)
_HIT_COLUMNS = ("serial", "query_id", "vec_id", "score")
_INT64_MIN = -(2**63)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component, or null if any input is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    shard_rows: int = 4096,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. A candidate with the query's id is
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Short or empty vectors are zero-padded. Queries are deduplicated, while duplicate candidates are
    ranked separately. Scores are clamped to the int64 range. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def local_top_k(
        query_df: DataFrame, lists: DataFrame, num_blocks: int, num_tasks: int
    ) -> DataFrame:
        query_df = query_df.withColumns(
            {
                "block": _hash_partition_id(num_blocks),
                "task": _explode_partition_ids(num_tasks),
            }
        )
        lists = lists.withColumns(
            {
                "block": _explode_partition_ids(num_blocks),
                "task": col("shard") % num_tasks,
            }
        )
        cogrouped = query_df.groupBy("block", "task").cogroup(
            lists.groupBy("block", "task")
        )
        schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        return cogrouped.applyInArrow(
            lambda block, task_lists: _search_shards(block, task_lists, k), schema
        )

    def search() -> DataFrame:
        query_df = _stored(_filter_valid_vectors(queries).distinct())
        candidate_df = _stored(_filter_valid_vectors(candidates))
        num_blocks = max(1, math.ceil(query_df.count() / block_rows))
        num_rows, num_cells = candidate_df.agg(
            count("*"), F.sum(F.size("vector"))
        ).first()
        num_shards = math.ceil(
            max(1, num_rows / shard_rows, (num_cells or 0) / _MAX_SHARD_CELLS)
        )
        by_shard = candidate_df.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).groupBy("shard")
        lists = materialize(
            by_shard.applyInArrow(lambda rows: _build_sorted_lists(rows), _LISTS_SCHEMA)
        )
        unbounded_queries = query_df.withColumn("floor", lit(_INT64_MIN))
        hits = materialize(
            local_top_k(
                unbounded_queries, lists.filter(col("shard") == 0), num_blocks, 1
            )
        )
        if num_shards > 1:
            kth_score = when(count("*") == k, F.min("score")).alias("floor")
            bounded_queries = query_df.join(
                hits.groupBy("serial").agg(kth_score), "serial", "left"
            )
            num_tasks = math.ceil(num_shards / _SHARDS_PER_TASK)
            hits = hits.union(
                local_top_k(
                    bounded_queries,
                    lists.filter(col("shard") > 0),
                    num_blocks,
                    num_tasks,
                )
            )
        ranked = top_k_per_group(hits, k, "serial", desc("score"), "vec_id")
        rank = col("position").cast("int").alias("rank")
        return ranked.select("query_id", rank, "vec_id", "score")

    return materialize_and_clean_up(queries.sparkSession, search)


class SortedListReader:
    """Sequential reader for a shard's sorted lists.

    Each list is a column of ascending `values`, with their row indices in `rows`. Each entry is
    read once, regardless of the number of queries. `depth` is the current scan depth.
    """

    def __init__(self, rows: np.ndarray, values: np.ndarray) -> None:
        self._rows, self._values = rows, values
        self._known = np.zeros_like(values)
        self._seen = np.zeros(values.shape, bool)
        self._intervals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.depth = 0

    def contenders(
        self, queries: np.ndarray, mask: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `mask` pruned to each query's possible top `k` rows, and each query's stop depth.

        `thresholds` holds, per query, a score already reached by `k` candidates in other shards.
        """
        mask = mask.copy()
        thresholds = thresholds.copy()
        stop_depths = np.zeros(len(queries), np.int64)
        for depth in self._depths():
            active = np.flatnonzero(mask.sum(axis=1) > k)
            if not len(active):
                break
            rows = np.flatnonzero(mask[active].any(axis=0))
            lower, upper = self._score_bounds(
                queries[active].astype(np.float64), rows, depth
            )
            active_mask = mask[active].take(rows, axis=1)
            lower[~active_mask] = -np.inf
            improved = (lower > thresholds[active, None]).sum(axis=1) >= k
            thresholds[active[improved]] = np.partition(lower[improved], -k, axis=1)[
                :, -k
            ]
            mask[np.ix_(active, rows)] = active_mask & (
                upper >= thresholds[active, None]
            )
            stop_depths[active] = depth
        return mask, stop_depths

    def exact_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scan the rest of the lists and compute exact scores for the given rows."""
        self._advance((len(self._known) + 1) // 2)
        vectors = self._known[rows].T
        left = queries.astype(np.float64)
        right = vectors.astype(np.float64)
        if (abs(left) @ abs(right)).max(initial=0) < 2**52:
            return (left @ right).astype(np.int64)
        bigint_scores = queries.astype(object) @ vectors.astype(object)
        return bigint_scores.clip(_INT64_MIN, 2**63 - 1).astype(np.int64)

    def _depths(self) -> Iterator[int]:
        """Yield the depths at which to check bounds: a short prefix, then half of each remainder."""
        middle = (len(self._rows) + 1) // 2
        depth = math.ceil(middle / 16)
        while depth < middle:
            yield depth
            depth += math.ceil((middle - depth) / 2)
        yield middle

    def _advance(self, depth: int) -> None:
        """Scan to `depth` entries from both ends, caching component bounds at each check depth."""
        size, num_dims = self._values.shape
        for check_depth in self._depths():
            if self.depth < check_depth <= depth:
                for segment in (
                    slice(self.depth, check_depth),
                    slice(size - check_depth, size - self.depth),
                ):
                    np.put_along_axis(
                        self._known, self._rows[segment], self._values[segment], axis=0
                    )
                    np.put_along_axis(self._seen, self._rows[segment], True, axis=0)
                known = self._known.astype(np.float64)
                low = np.where(self._seen, known, self._values[check_depth - 1])
                high = np.where(self._seen, known, self._values[-check_depth])
                tolerance = (
                    (num_dims + 4) * np.finfo(np.float64).eps * (abs(low) + abs(high))
                )
                self._intervals[check_depth] = (low + high) / 2, (
                    high - low
                ) / 2 + tolerance
                self.depth = check_depth

    def _score_bounds(self, queries: np.ndarray, rows: np.ndarray, depth: int) -> tuple:
        """Return lower and upper score bounds per query and row, allowing for rounding error."""
        self._advance(depth)
        centres, radii = self._intervals[depth]
        centre = queries @ centres[rows].T
        radius = abs(queries) @ radii[rows].T
        return centre - radius, centre + radius


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _stored(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("serial"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _build_sorted_lists(shard: pa.Table) -> pa.Table:
    columns = np.column_stack(
        [shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"])]
    ).T
    values, counts = zip(*[np.unique(column, return_counts=True) for column in columns])
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(columns)),
            "dimension": np.arange(-1, len(columns) - 1, dtype=np.int32),
            "rows": list(np.argsort(columns).astype(np.int32)),
            "values": values,
            "counts": [run_lengths.astype(np.int32) for run_lengths in counts],
        }
    )


def _open_shard(lists: pa.Table, num_dims: int) -> tuple[np.ndarray, SortedListReader]:
    """Return a shard's ids and a reader limited to the queries' `num_dims` dimensions."""
    lists = lists.sort_by("dimension").slice(0, num_dims + 1)
    rows, values, counts = (
        pc.list_flatten(column).to_numpy() for column in lists.columns[2:5]
    )
    rows, values = (
        flat.reshape(len(lists), -1).T for flat in (rows, np.repeat(values, counts))
    )
    ids = np.empty(len(rows), np.int64)
    ids[rows[:, 0]] = values[:, 0]
    return ids, SortedListReader(rows[:, 1:].copy(), values[:, 1:].copy())


def _search_shards(block: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    top_hits = np.empty((len(_HIT_COLUMNS), 0), np.int64)
    serials = block["serial"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    queries = _to_padded_matrix(block["vector"])
    kth_scores = block["floor"].fill_null(_INT64_MIN).to_numpy().copy()
    for shard in lists["shard"].unique() if block.num_rows else ():
        shard_lists = lists.filter(pc.equal(lists["shard"], shard))
        ids, reader = _open_shard(shard_lists, queries.shape[1])
        thresholds = np.where(
            kth_scores > _INT64_MIN, np.nextafter(kth_scores, -np.inf), -np.inf
        )
        hits = [top_hits]
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            vectors = queries[batch, : len(shard_lists) - 1]
            mask, _ = reader.contenders(
                vectors, query_ids[batch, None] != ids, thresholds[batch], k
            )
            rows = np.flatnonzero(mask.any(axis=0))
            query_idx, candidate_idx = np.nonzero(mask[:, rows])
            if len(rows):
                scores = reader.exact_scores(vectors, rows)[query_idx, candidate_idx]
                batch_hits = np.stack(
                    [
                        start + query_idx,
                        query_ids[batch][query_idx],
                        ids[rows[candidate_idx]],
                        scores,
                    ]
                )
                hits.append(_top_k_hits(batch_hits, k)[0])
        top_hits, kth_hits = _top_k_hits(np.hstack(hits), k)
        kth_scores[kth_hits[0]] = np.maximum(kth_scores[kth_hits[0]], kth_hits[3])
    top_hits[0] = serials[top_hits[0]]
    return pa.table(dict(zip(_HIT_COLUMNS, top_hits)))


def _top_k_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` hits and its k-th hit. Array rows follow `_HIT_COLUMNS`."""
    hits = hits[:, np.lexsort((hits[2], ~hits[3], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks < k], hits[:, ranks == k - 1]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(vectors)
    return matrix
