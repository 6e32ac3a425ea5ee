"""Pack tokenized documents into few sequences using hierarchical residual packing.

Pieces are hashed into partitions of bounded size, so each gets a representative sample of lengths.
Each partition packs its pieces by best-fit decreasing and finalizes its nearly full bins. Residual
bins move up a tree as single items, and every node packs those of its children the same way. Only
item ids and lengths are used for packing, and no task or query plan grows with the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import (
    project,
    integer_divide,
    restore_columns,
    with_temp_columns,
    materialize_and_clean_up,
    valid_utf8_text,
)
from claimsieve.llm.tokenizing import BatchEncoder, broadcast_tokenizer
from claimsieve.operators.lookup import attach
from claimsieve.sources.workspace import materialize

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = "node long, item long, bin long, offset long, passed_on long"


def split_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Each text is tokenized in full and followed by `eos_id`. Only documents longer than `capacity`
    are split. All pieces but the first are full, so the end of a document keeps the most context.
    A null or empty text yields one piece of length 1.

    `piece` is zero-based, `start` is the token offset in the document, and `ids` holds little-endian
    uint32 values. Every row is treated as a document, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            doc_ids = batch["doc_id"]
            for ids, counts in encoder.encode(batch["text"]):
                yield _split_batch(
                    doc_ids,
                    np.insert(ids, counts.cumsum(), eos_id),
                    counts + 1,
                    capacity,
                )
                doc_ids = doc_ids[len(counts) :]

    texts = project(docs, doc_id=col("doc_id").cast("long"), text=valid_utf8_text())
    return texts.mapInArrow(tokenize_and_split, _PIECES)


def pack_hierarchically(
    pieces: DataFrame,
    capacity: int = 1024,
    *,
    nearly_full: float = 0.99,
    task_items: int = 65_536,
    fan_in: int = 32,
) -> DataFrame:
    """Add each piece's arbitrary numeric `sequence_id` and its contiguous `offset` in that sequence.

    `length` must be between 1 and `capacity`; a null or out-of-range value raises an error. Every
    row is placed exactly once, including duplicates, and ties in length follow input order. Other
    columns are preserved unless they share a name with an output column. Empty input returns no rows.

    A bin is finalized once its fill ratio reaches `nearly_full`. Each task packs about `task_items`
    items, and each tree node has `fan_in` children.
    """
    if not 2 <= fan_in <= task_items or not 0 < nearly_full <= 1:
        raise ValueError(
            "fan_in must be from 2 to task_items, and nearly_full a positive share"
        )
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    indexed = materialize(
        with_temp_columns(pieces, item=monotonically_increasing_id(), length=length)
    )
    is_short = col("length") < capacity
    short_count, invalid_count = indexed.agg(
        count_if(is_short), count_if(isnull("length"))
    ).first()
    if invalid_count:
        raise ValueError(f"every length must be from 1 to {capacity}")

    def pack_level(items: DataFrame) -> DataFrame:
        limits = capacity, nearly_full * capacity, task_items // fan_in
        by_node = items.groupBy("node")
        return materialize(
            by_node.applyInArrow(
                lambda table: _pack_node(table, *limits), _PACKED_SCHEMA
            )
        )

    def compute_placements() -> DataFrame:
        num_nodes = max(1, math.ceil(short_count / task_items))
        leaf = pmod(xxhash64("item"), lit(num_nodes)).alias("node")
        level = pack_level(indexed.filter(is_short).select(leaf, "item", "length"))
        placements = level.select("item", "bin", "offset")
        while num_nodes > 1:
            num_nodes = math.ceil(num_nodes / fan_in)
            parent = integer_divide(col("node"), fan_in)
            residual_bins = project(
                level, node=parent, item=col("bin"), length=col("passed_on")
            )
            level = pack_level(residual_bins.filter(col("length") > 0))
            placements = _apply_bin_merges(placements, level)
        return placements

    full_pieces = indexed.filter(~is_short).withColumns(
        {"bin": col("item"), "offset": lit(0)}
    )
    short_pieces = indexed.filter(is_short).join(
        materialize_and_clean_up(pieces.sparkSession, compute_placements), "item"
    )
    packed = short_pieces.unionByName(full_pieces)
    return restore_columns(packed, pieces, sequence_id=col("bin"), offset=col("offset"))


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the tightest-fitting bin, opening a new bin if none fits.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bin_ids, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit n is set while some bin has exactly n tokens of free space.
    free_space_mask = 0
    for item, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack_node(
    items: pa.Table, capacity: int, fill_threshold: float, max_residual_bins: int
) -> pa.Table:
    """Pack one tree node's items and select the residual bins to send to its parent.

    A `bin` takes the id of its first item. For a residual bin, that item's row also holds the bin's
    token count in `passed_on`.

    Best fit leaves at most one bin half empty, and a merge requires such a bin. A parent therefore
    makes at most one merge per child, so sending only the `max_residual_bins` emptiest is enough.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
    bin_sizes = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero((bin_sizes > 0) & (bin_sizes < fill_threshold))
    residual_bins = underfull[
        np.argsort(bin_sizes[underfull], kind="stable")[:max_residual_bins]
    ]
    residual_sizes = np.zeros_like(bin_sizes)
    residual_sizes[residual_bins] = bin_sizes[residual_bins]
    results = {
        "bin": items["item"].take(bin_ids),
        "offset": offsets,
        "passed_on": residual_sizes,
    }
    return pa.table({"node": items["node"], "item": items["item"], **results})


def _apply_bin_merges(placements: DataFrame, level: DataFrame) -> DataFrame:
    """Update the bin and offset of pieces whose bin was appended to another at this tree level."""
    merged_bins = level.filter(col("offset") > 0)
    bin_mapping = project(
        merged_bins, bin=col("item"), into=col("bin"), behind=col("offset")
    )
    return attach(placements, materialize(bin_mapping), "bin").select(
        "item",
        coalesce("into", "bin").alias("bin"),
        (col("offset") + coalesce("behind", lit(0))).alias("offset"),
    )


def _split_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
    )
    ends = counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    id_bytes = pa.array(
        [piece.tobytes() for piece in np.split(ids, lengths.cumsum()[:-1])], pa.binary()
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            ends - lengths,
            lengths,
            id_bytes,
        ],
        names=["doc_id", "piece", "start", "length", "ids"],
    )
