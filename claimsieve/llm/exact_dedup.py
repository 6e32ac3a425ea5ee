"""Exact document deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups equal blocks into runs, and each run gets an
integer id (the `name` column). Adjacent ids are then paired and assigned ids in the same way, halving
each sequence until one id remains. Two texts end with the same id at the same height if and only if
they are equal: blocks and pairs are compared byte by byte, so hash collisions cannot merge them.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    let,
    select_distinct_documents,
    null_to_empty,
    project,
    materialize_and_clean_up,
)
from claimsieve.operators.lookup import attach
from claimsieve.sources.workspace import materialize

# Columns that locate a symbol: document key, position, and the document's symbol count at this level.
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "position", "symbols"]
_SYMBOL_ID_SCHEMA = (
    "_id long, _content long, position int, symbols int, name long, edge binary"
)


def exact_duplicate_groups(
    docs: DataFrame, *extra_columns: Column, block_bytes: int = 1024
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `extra_columns` for each row.

    Rows are grouped by their full text, without normalization; null is treated as empty. Exactly
    one row per group is marked `kept`: one with the largest id, which is the group's `keep_id`.
    Repeated rows count towards `group_size`. A null id is kept only if the group has no non-null
    id. Other columns are ignored unless listed in `extra_columns`. Empty input returns no rows.
    """
    return _mark_duplicates(docs, struct("doc_id", *extra_columns), block_bytes).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        *[col("row")[name].alias(name) for name in docs.select(*extra_columns).columns],
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` marks as `kept`, with all their columns."""
    marked = _mark_duplicates(docs, struct("doc_id"), block_bytes)
    return select_distinct_documents(
        docs, marked.filter("kept").select(*DOC_KEY_COLUMNS)
    )


def _mark_duplicates(
    docs: DataFrame, row_struct: Column, block_bytes: int
) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    spark = docs.sparkSession

    def mark_rows() -> DataFrame:
        text_ids = materialize_and_clean_up(
            spark, lambda: _compute_text_ids(docs, block_bytes)
        )
        rows = project(
            docs, **document_key(), row=row_struct, serial=monotonically_increasing_id()
        )
        rows = materialize(attach(materialize(rows), text_ids, *DOC_KEY_COLUMNS))
        groups = rows.groupBy("height", "name").agg(
            F.max(struct("row.doc_id", "_content", "serial")).alias("keeper"),
            count("*").alias("group_size"),
        )
        with_groups = attach(rows, materialize(groups), "height", "name")
        return with_groups.withColumn("kept", col("serial") == col("keeper.serial"))

    return materialize_and_clean_up(spark, mark_rows)


def _compute_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each text to a single id (`name`), returned with its `height` per document key."""
    blocks = project(
        docs,
        **document_key(),
        blocks=_split_into_blocks(null_to_empty("text"), block_bytes),
    )
    blocks = blocks.withColumn("symbols", size("blocks"))
    symbols = blocks.select(
        *DOC_KEY_COLUMNS,
        "symbols",
        posexplode_outer("blocks").alias("position", "symbol"),
    )
    results = []
    for height in itertools.count():
        symbol_ids = _assign_symbol_ids(symbols)
        completed = symbol_ids.filter("symbols = 1")
        pending = symbol_ids.filter("symbols > 1")
        results.append(
            completed.select(*DOC_KEY_COLUMNS, lit(height).alias("height"), "name")
        )
        if pending.isEmpty():
            return functools.reduce(DataFrame.unionByName, results).distinct()
        symbols = _adjacent_pairs(pending)


def _split_into_blocks(text: Column, block_bytes: int) -> Column:
    """Split the text's UTF-8 bytes into blocks. Empty text produces one empty block."""

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(data, start, block_bytes))

    return let(text.cast("binary"), split_bytes)


def _adjacent_pairs(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. A trailing unpaired id is its own symbol."""
    left, right = [
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    ]
    return symbol_ids.groupBy(
        *DOC_KEY_COLUMNS,
        shiftright("position", 1).alias("position"),
        shiftright(col("symbols") + 1, 1).alias("symbols"),
    ).agg(concat_ws(",", left, right).cast("binary").alias("symbol"))


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Replace each `symbol` with an id (`name`) that is shared if and only if symbols are equal.

    Symbols are sorted by hash (`route`) and then by their bytes. Range partitioning on the hash and
    a salt spreads a very frequent symbol over many tasks. Each task assigns ids to its own runs,
    and the few runs at partition boundaries are reconciled afterwards.
    """
    salt = xxhash64(*_POSITION_COLUMNS, spark_partition_id())
    sorted_symbols = (
        symbols.withColumns({"route": xxhash64("symbol"), "tie_break": salt})
        .repartitionByRange("route", "tie_break")
        .sortWithinPartitions("route", "symbol")
        .select(
            *_POSITION_COLUMNS,
            "route",
            "symbol",
            monotonically_increasing_id().alias("serial"),
        )
    )
    run_ids = materialize(sorted_symbols.mapInArrow(_assign_run_ids, _SYMBOL_ID_SCHEMA))
    canonical_id = F.min("name").over(Window.partitionBy("edge")).alias("agreed")
    boundary_ids = run_ids.filter(isnotnull("edge")).select("name", canonical_id)
    # Safe to broadcast: two ids for each end of each partition, regardless of data size.
    reconciled = run_ids.filter(isnull("edge")).join(
        broadcast(boundary_ids), "name", "left"
    )
    return reconciled.select(
        *_POSITION_COLUMNS, coalesce("agreed", "name").alias("name")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each run of equal symbols the `serial` of its first row as its id.

    Then emit one extra row for each run with the partition's first or last hash (`route`).
    """
    boundary_runs, last_symbol, last_id, first_hash = [], None, -1, None
    for batch in batches:
        symbols, hashes = batch["symbol"], batch["route"].to_numpy()
        is_changed = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.r_[symbols[0].as_py() != last_symbol, is_changed]
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["serial"].to_numpy(), last_id)
        )
        last_symbol = symbols[-1].as_py()
        last_id = run_ids[-1]
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_runs = [
            run for run in boundary_runs if run["route"] in boundary_hashes
        ] + [
            {"route": hashes[row], "name": run_ids[row], "edge": symbols[row].as_py()}
            for row in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        ]
        output_batch = batch.select(_POSITION_COLUMNS).append_column(
            "name", pa.array(run_ids)
        )
        output_batch = output_batch.append_column(
            "edge", pa.nulls(len(run_ids), pa.binary())
        )
        yield output_batch
    if boundary_runs:
        placeholder_position = dict.fromkeys(_POSITION_COLUMNS, 0)
        yield pa.RecordBatch.from_pylist(
            [placeholder_position | run for run in boundary_runs], output_batch.schema
        )
