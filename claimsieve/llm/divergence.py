"""Measure how term distributions diverge between the sources of each language.

A term's weight in a group is its smoothed relative frequency, in parts per billion. Two weights
`p` and `q` contribute `(p - q)^2 / (p + q)`, and the sum over all terms is the triangular
discrimination (Topsøe, 2000). All arithmetic uses integers and floor division, so results do not
depend on summation order.

A term's stripe holds its counts in all sources, so its contribution to every divergence can be
computed from the stripe and the source totals, without a join between sources. Each language's
stripes are split into bounded shards that emit only partial sums and top terms. A shard processes
one source at a time, so no task holds all source pairs in memory, however many there are.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import materialize_and_clean_up
from claimsieve.llm.stripes import select_text_columns, term_stripes
from claimsieve.operators.lookup import matching
from claimsieve.operators.salting import shuffle_partitions
from claimsieve.sources.workspace import materialize

_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"
_SHARD_KEY = ("lang", "shard")
_CELLS_PER_BATCH = 2**18

# Each language is sharded across all partitions, unless shards would have fewer cells than this.
_MIN_SHARD_CELLS = 2**13


def source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    *,
    smoothing: int = 2,
    task_cells: int = 1_000_000,
) -> DataFrame:
    """Return ranked findings (`part`, `item`, `value`, `rank`) for each `lang` and `source`.

    A language's vocabulary is the `V` terms that occur in at least `min_documents` of its
    documents. In a source or whole language with `N` in-vocabulary tokens, a term that occurs
    `count` times has weight `1 + 10^9 (count + smoothing) / (N + smoothing V)`. `part` is one of:

    - `pair`: every other source in the language, with its divergence over the whole vocabulary.
    - `term`: the source's `top_terms` most overrepresented terms relative to its language, among
      those that occur in the source.

    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order. A null
    text, language or source is treated as empty, and text is never truncated. Sources with no terms
    are still compared, and an empty vocabulary makes every divergence 0. Duplicate rows are counted
    separately. Other columns are ignored, and empty input produces empty output. `task_cells`
    limits the number of counts held per task and does not affect the result.
    """
    if smoothing < 1 or top_terms < 0:
        raise ValueError("smoothing must be at least 1, and top_terms at least 0")

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        is_stripe = rows["term"].is_valid()
        shard = _Shard(
            rows.filter(is_stripe), rows.filter(pc.invert(is_stripe)), smoothing
        )
        for findings in itertools.chain(
            shard.pair_sums(), [shard.leading_terms(top_terms)]
        ):
            yield from findings.to_batches()

    def compute_divergences() -> DataFrame:
        stripes = materialize(term_stripes(docs, min_documents, task_cells))
        totals = materialize(_group_totals(docs, stripes))
        shard_plan = materialize(_plan_language_shards(stripes, totals, task_cells))
        term_shard = pmod(xxhash64("term"), "shards")
        all_shards = explode(sequence(lit(0), col("shards") - 1))
        sharded_stripes = matching(stripes, shard_plan, "lang").withColumn(
            "shard", term_shard
        )
        replicated_totals = matching(totals, shard_plan, "lang").withColumn(
            "shard", all_shards
        )
        rows = sharded_stripes.unionByName(replicated_totals, allowMissingColumns=True)
        # A shard's cost grows with its source count, so small shards must not be coalesced.
        grouped = rows.repartition(shuffle_partitions(docs), *_SHARD_KEY).groupBy(
            *_SHARD_KEY
        )
        return _rank_findings(
            grouped.applyInArrow(process_shard, _FINDINGS_SCHEMA), top_terms
        )

    return materialize_and_clean_up(docs.sparkSession, compute_divergences)


def parts_per_billion(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Compute `floor(10^9 numerators / denominators)` by long division.

    The result is exact for denominators up to 9 * 10^15.
    """
    result = 0
    for _ in range(3):
        digits, numerators = np.divmod(numerators * 1000, denominators)
        result = result * 1000 + digits
    return result


def _group_totals(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """Count in-vocabulary tokens as `total` for every language and source that has a document."""
    term_counts = stripes.select("lang", inline(arrays_zip("sources", "counts")))
    zero_counts = select_text_columns(docs).select(
        "lang", "source", lit(0).alias("count")
    )
    return (
        zero_counts.union(term_counts)
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"))
    )


def _plan_language_shards(
    stripes: DataFrame, totals: DataFrame, task_cells: int
) -> DataFrame:
    """Count each language's vocabulary `terms` and size its `shards` by cells and source pairs."""
    rows = stripes.select("lang", size("sources").alias("cells"))
    rows = rows.unionByName(totals.select("lang", "source"), allowMissingColumns=True)
    num_cells = coalesce(F.sum("cells"), lit(0))
    cost = greatest(num_cells, count("source") * count("source"))
    parallelism = least(ceil(cost / _MIN_SHARD_CELLS), lit(shuffle_partitions(stripes)))
    num_shards = greatest(ceil(num_cells / task_cells), parallelism)
    return rows.groupBy("lang").agg(
        count("cells").alias("terms"), num_shards.alias("shards")
    )


def _rank_findings(findings: DataFrame, top_terms: int) -> DataFrame:
    """Sum and rank the per-shard findings, reporting each source pair in both directions."""
    is_pair = col("part") == "pair"
    forward = struct("source", "item")
    reverse = struct(col("item").alias("source"), col("source").alias("item"))
    directions = when(is_pair, array(forward, reverse)).otherwise(array(forward))
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    return (
        findings.select("lang", "part", "value", inline(directions))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(is_pair | (col("rank") <= top_terms))
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Shard:
    """A subset of a language's stripes, as a sparse weight matrix of terms by all its sources."""

    def __init__(
        self, stripes: pa.Table, source_totals: pa.Table, smoothing: int
    ) -> None:
        stripes = stripes.sort_by("term")
        source_totals = source_totals.sort_by("source")
        self._language = source_totals.slice(0, 1).to_pylist()[0]
        self._terms = stripes["term"]
        self._sources = source_totals["source"].combine_chunks()
        self._widths = (
            pc.list_value_length(stripes["sources"]).to_numpy().astype(np.int64)
        )
        self._starts = self._widths.cumsum() - self._widths
        self._rows = np.repeat(np.arange(len(stripes)), self._widths)
        self._columns = pc.index_in(
            pc.list_flatten(stripes["sources"]), self._sources
        ).to_numpy()

        def compute_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
            denominators = totals + smoothing * self._language["terms"]
            return 1 + parts_per_billion(
                counts + smoothing, np.maximum(denominators, smoothing)
            )

        counts = pc.list_flatten(stripes["counts"]).to_numpy()
        totals = source_totals["total"].to_numpy()
        self._weights = compute_weights(counts, totals[self._columns])
        self._unused_weights = compute_weights(np.zeros_like(totals), totals)
        self._language_weights = compute_weights(
            np.add.reduceat(counts, self._starts), totals.sum()
        )

    def pair_sums(self) -> Iterator[pa.Table]:
        """Yield partial divergence sums, each keyed by one of the two sources in its pair.

        Sources are assigned round-robin to shards, which emit their baseline divergences as if all
        term counts were zero. Each term that occurs in either source of a pair then adds a
        correction, keyed by the first source that contains it.
        """
        source_ids = np.arange(len(self._sources))
        cells_by_source = np.argsort(self._columns, kind="stable")
        split_points = np.searchsorted(self._columns[cells_by_source], source_ids[1:])
        batch_size = max(1, _CELLS_PER_BATCH // len(source_ids))
        is_assigned = source_ids % self._language["shards"] == self._language["shard"]
        for source, cells in enumerate(np.split(cells_by_source, split_points)):
            baseline = _triangular_discrimination(
                self._unused_weights[source], self._unused_weights
            )
            is_later = source_ids > source
            emits_baseline = is_later & is_assigned[source]
            sums = self._language["terms"] * baseline * emits_baseline
            for start in range(0, len(cells), batch_size):
                weights, is_present = self._dense(
                    self._rows[cells[start : start + batch_size]]
                )
                corrections = (
                    _triangular_discrimination(weights[:, [source]], weights) - baseline
                )
                sums += corrections.sum(axis=0, where=is_later | ~is_present)
            right_ids = np.flatnonzero((sums != 0) | emits_baseline)
            left_ids = np.full(len(right_ids), source)
            yield self._findings(
                "pair", left_ids, self._sources.take(right_ids), sums[right_ids]
            )

    def leading_terms(self, top_k: int) -> pa.Table:
        """Return this shard's `top_k` terms per source, by overrepresentation in the language."""
        language_weights = self._language_weights[self._rows]
        scores = _triangular_discrimination(self._weights, language_weights)
        cells = np.flatnonzero(self._weights > language_weights)
        cells = cells[np.lexsort((-scores[cells], self._columns[cells]))]
        source_ids = self._columns[cells]
        cells = cells[
            np.arange(len(cells)) - np.searchsorted(source_ids, source_ids) < top_k
        ]
        terms = self._terms.take(self._rows[cells])
        return self._findings("term", self._columns[cells], terms, scores[cells])

    def _dense(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense term-by-source weight matrix and presence mask for the given rows."""
        widths = self._widths[rows]
        dense_rows = np.repeat(np.arange(len(rows)), widths)
        cells = (
            np.arange(len(dense_rows))
            + (self._starts[rows] - widths.cumsum() + widths)[dense_rows]
        )
        weights = np.tile(self._unused_weights, (len(rows), 1))
        is_present = np.zeros(weights.shape, bool)
        weights[dense_rows, self._columns[cells]] = self._weights[cells]
        is_present[dense_rows, self._columns[cells]] = True
        return weights, is_present

    def _findings(
        self, part: str, source_ids: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "lang": pa.repeat(
                    pa.scalar(self._language["lang"], items.type), len(source_ids)
                ),
                "source": self._sources.take(source_ids),
                "part": pa.repeat(pa.scalar(part, items.type), len(source_ids)),
                "item": items,
                "value": values,
            }
        )
