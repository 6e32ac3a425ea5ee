"""Pack tokenized documents into training sequences using best-fit decreasing.

A document is split only if it exceeds the context window, into full windows plus a remainder (Ding
et al., 2024). Packing is global across the corpus. Spark builds a histogram of piece lengths and
assigns row numbers within each length. A plan computed from the histogram alone then maps each row
number to a sequence and offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from claimsieve.llm.best_fit import PlacementRun, best_fit_runs
from claimsieve.llm.corpus import (
    project,
    integer_divide,
    restore_columns,
    with_temp_columns,
    materialize_and_clean_up,
    valid_utf8_text,
)
from claimsieve.llm.tokenizing import ID_TYPE, BatchEncoder, broadcast_tokenizer
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.sources.workspace import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack documents into training sequences padded with `eos_id`."""
    placed_pieces = place_pieces(
        cut_documents(docs, tokenizer_file, window, eos_id), window
    )
    return assemble_sequences(placed_pieces, window, eos_id)


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start` (offset in the document), `length`, `doc_tokens`
    and `ids` (little-endian uint32 token ids). Each text is tokenized in full and terminated with
    `eos_id`, so a null or empty text yields one piece of length 1. Every row is a separate
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            row_offset = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, counts.cumsum(), eos_id)
                yield _split_batch(
                    batch["doc_id"].slice(row_offset, len(counts)),
                    ids_with_eos,
                    counts + 1,
                    window,
                )
                row_offset += len(counts)

    texts = project(docs, doc_id=col("doc_id").cast("long"), text=valid_utf8_text())
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Append each piece's `sequence_id` and `offset` within it, both zero-based and without gaps.

    Raises ValueError unless every `length` is between 1 and `window`. Pieces of equal length are
    ordered by a hash of `doc_id` and `start`, which makes placement deterministic and spreads out
    pieces that are adjacent in the corpus. All input columns are preserved, except that the two
    output columns overwrite any with the same name. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    temp_cols = {
        "serial": monotonically_increasing_id(),
        "length": when(col("length").between(1, window), col("length").cast("long")),
        "draw": xxhash64("doc_id", "start"),
    }
    keyed_pieces = materialize(with_temp_columns(pieces, **temp_cols))

    def compute_placements() -> DataFrame:
        # Safe to collect: at most one row per valid length, plus one for all invalid lengths.
        counts = dict(keyed_pieces.groupBy("length").count().collect())
        if None in counts:
            raise ValueError(f"every length must be from 1 to {window}")
        plan = np.array(best_fit_runs(counts, window), np.int64).reshape(
            -1, len(PlacementRun._fields)
        )
        # Safe to broadcast: the window bounds the number of runs, regardless of the piece count.
        runs = broadcast(
            spark.createDataFrame(pa.table(dict(zip(PlacementRun._fields, plan.T))))
        )
        numbered = with_row_numbers(
            keyed_pieces.select(*temp_cols), "draw", "serial", within=["length"]
        )
        index_in_run = col("position") - 1 - col("first_piece")
        return (
            numbered.join(runs, "length")
            .filter((index_in_run >= 0) & (index_in_run < col("count")))
            .select(
                "serial",
                (
                    col("first_sequence") + integer_divide(index_in_run, col("each"))
                ).alias("sequence_id"),
                (
                    col("first_offset") + index_in_run % col("each") * col("length")
                ).alias("offset"),
            )
        )

    placed_pieces = keyed_pieces.join(
        materialize_and_clean_up(spark, compute_placements), "serial"
    )
    return restore_columns(
        placed_pieces, pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its `tokens` count, `ids` and `pieces` (for attention masks).

    Sequences are padded to the window size unless their token count is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(window - col("tokens")).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        concat(ids, padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _split_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // window)
    doc_idx = np.repeat(np.arange(len(counts)), piece_counts)
    starts = (
        np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
    ) * window
    lengths = np.minimum(counts[doc_idx] - starts, window)
    piece_bytes = [piece.tobytes() for piece in np.split(ids, lengths.cumsum()[:-1])]
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            starts,
            lengths,
            counts[doc_idx],
            pa.array(piece_bytes, pa.binary()),
        ],
        names=["doc_id", "start", "length", "doc_tokens", "ids"],
    )
