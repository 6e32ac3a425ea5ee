"""Count terms by language and source using the stripes pattern (Lin and Dyer, 2010).

A stripe holds the statistics for one term in one language: its document frequency (`documents`) and
its `counts` in each of its `sources`. Each task aggregates whole documents in hash tables and spills
its stripes when they exceed a limit. A spill therefore shuffles one row per stripe, however frequent
the term is. The spilled stripes are then sorted by key and merged in a streaming pass.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from claimsieve.llm.corpus import null_to_empty, project
from claimsieve.llm.memory import release_memory

_STRIPES_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_STRIPE_KEY = ["lang", "term"]

_BYTES_AT_ONCE = 2 * 2**20

# UTF-8 byte mapping: lowercase A-Z, replace ASCII non-letters with a space, keep all other bytes.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select `lang`, `source` and `text`, mapping null to empty and invalid UTF-8 to U+FFFD."""
    columns = ("lang", "source", "text")
    return project(
        docs, **{name: make_valid_utf8(null_to_empty(name)) for name in columns}
    )


def term_stripes(
    docs: DataFrame, min_documents: int = 1, spill_threshold: int = 1_000_000
) -> DataFrame:
    """Return one stripe per `lang` and `term` with a document frequency of at least `min_documents`.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z are lowercased. Texts are
    never truncated, and nulls are treated as empty. Every row counts as a document, including
    duplicates. Other columns are ignored, and empty input returns no rows.

    A task spills once it holds `spill_threshold` cells, bounding memory without affecting results.
    """
    partial_stripes = select_text_columns(docs).mapInArrow(
        lambda batches: _build_partial_stripes(batches, spill_threshold),
        _STRIPES_SCHEMA,
    )
    sorted_stripes = partial_stripes.repartition(*_STRIPE_KEY).sortWithinPartitions(
        "term", "lang"
    )
    return sorted_stripes.mapInArrow(
        lambda batches: _merge_sorted_stripes(batches, min_documents), _STRIPES_SCHEMA
    )


def _build_partial_stripes(
    batches: Iterator[pa.RecordBatch], spill_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate stripes map-side, buffering small chunks since each merge scans all cells in memory."""
    aggregated, pending = [], []
    for chunk in itertools.chain.from_iterable(map(_split_batch, batches)):
        pending.append(_documents_to_cells(chunk))
        if sum(map(len, pending)) >= spill_threshold // 4:
            aggregated = [_sum_cells(*aggregated, *pending)]
            pending = []
            if len(aggregated[0]) >= spill_threshold:
                yield from _to_batches(_cells_to_stripes(aggregated.pop()))
    if aggregated or pending:
        yield from _to_batches(_cells_to_stripes(_sum_cells(*aggregated, *pending)))
    del aggregated, pending
    release_memory()


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted stripes, buffering each batch's last key since only it can continue in the next."""

    def finalize_stripes(cells: pa.Table) -> list[pa.RecordBatch]:
        stripes = _cells_to_stripes(cells)
        return _to_batches(
            stripes.filter(pc.greater_equal(stripes["documents"], min_documents))
        )

    pending = []
    for batch in filter(len, batches):
        cells = _sum_cells(*pending, _stripes_to_cells(batch))
        is_last_key = pc.and_(
            *[pc.equal(cells[name], batch[name][-1]) for name in _STRIPE_KEY]
        )
        pending = [cells.filter(is_last_key)]
        yield from finalize_stripes(cells.filter(pc.invert(is_last_key)))
    for cells in pending:
        yield from finalize_stripes(cells)
    release_memory()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // _BYTES_AT_ONCE, prepend=-1)
    )
    for start, stop in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def _documents_to_cells(chunk: pa.RecordBatch) -> pa.Table:
    """Aggregate documents into cells: the `documents` and `count` per language, term and source."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in chunk["text"].cast(pa.large_binary()).to_pylist()
    ]
    words = pc.ascii_split_whitespace(pa.array(normalized, chunk["text"].type))
    terms = words.flatten().dictionary_encode()
    parent_idx = pc.list_parent_indices(words).to_numpy()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(chunk) + parent_idx
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_idx, doc_idx = np.divmod(term_doc_keys, len(chunk))

    # Identify each (language, source) group by the row index of its first document.
    first_row_by_group: dict[tuple[str, str], int] = {}
    groups = zip(chunk["lang"].to_pylist(), chunk["source"].to_pylist())
    group_ids = np.array(
        [first_row_by_group.setdefault(group, row) for row, group in enumerate(groups)]
    )
    order, starts = _group_equal_keys(term_idx * len(chunk) + group_ids[doc_idx])
    term_idx = term_idx[order[starts]]
    doc_idx = doc_idx[order[starts]]
    cells = pa.table(
        {
            "lang": chunk["lang"].take(doc_idx),
            "term": terms.dictionary.take(term_idx),
            "source": chunk["source"].take(doc_idx),
            "documents": np.diff(starts, append=len(order)),
            "count": np.add.reduceat(counts[order], starts),
        }
    )
    return cells.filter(pc.not_equal(cells["term"], ""))


def _stripes_to_cells(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes into cells, assigning each stripe's full document count to its first cell."""
    stripe_idx = pc.list_parent_indices(stripes["sources"]).to_numpy()
    return pa.table(
        {
            "lang": stripes["lang"].take(stripe_idx),
            "term": stripes["term"].take(stripe_idx),
            "source": stripes["sources"].flatten(),
            "documents": stripes["documents"].to_numpy()[stripe_idx]
            * np.diff(stripe_idx, prepend=-1),
            "count": stripes["counts"].flatten(),
        }
    )


def _sum_cells(*tables: pa.Table) -> pa.Table:
    """Sum cells by language, term and source, with each stripe's cells contiguous in the output."""
    cells = pa.concat_tables(tables)
    key_columns = [*_STRIPE_KEY, "source"]
    codes, dims = zip(*[_dictionary_encode(cells[name]) for name in key_columns])
    release_memory()
    order, starts = _group_equal_keys(np.ravel_multi_index(codes, dims))
    totals = cells.select(key_columns).take(order[starts])
    for name in ("documents", "count"):
        totals = totals.append_column(
            name, [np.add.reduceat(cells[name].to_numpy()[order], starts)]
        )
    return totals


def _cells_to_stripes(cells: pa.Table) -> pa.Table:
    """Build stripes from cells already aggregated by `_sum_cells`."""
    is_stripe_start = np.arange(len(cells)) == 0
    for name in _STRIPE_KEY:
        is_stripe_start[1:] |= pc.not_equal(
            cells[name][1:], cells[name][:-1]
        ).to_numpy()
    starts = np.flatnonzero(is_stripe_start)
    offsets = pa.array(np.append(starts, len(cells)), pa.int32())
    return pa.table(
        {
            **{name: cells[name].take(starts) for name in _STRIPE_KEY},
            "documents": np.add.reduceat(cells["documents"].to_numpy(), starts),
            "sources": pa.ListArray.from_arrays(
                offsets, cells["source"].combine_chunks()
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, cells["count"].combine_chunks()
            ),
        }
    )


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """Return each value's dictionary index and an exclusive upper bound on the indices."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary) + 1


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start offset of each run of equal keys."""
    order = np.argsort(keys)
    return order, np.flatnonzero(np.diff(keys[order], prepend=-1))


def _to_batches(table: pa.Table) -> list[pa.RecordBatch]:
    return table.to_batches(max_chunksize=2**16)
