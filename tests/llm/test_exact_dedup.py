"""Test block-based exact deduplication against a reference that groups by full text."""

import itertools

import pyarrow as pa
from pyspark.sql.functions import coalesce, lit

from claimsieve.llm import exact_dedup
from claimsieve.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import (
    documents,
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings


def reference_exact_dedup(rows):
    expected = []
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if (doc_text or "") == text]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        keep_index = ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(ids), i == keep_index, text)
            for i, doc_id in enumerate(ids)
        ]
    return sort_nulls_last(expected)


def test_distinguishes_texts_with_shared_blocks_across_partitions_and_batches(spark):
    texts = [
        "".join(letters)
        for n in range(7)
        for letters in itertools.product("aé", repeat=n)
    ]
    rows = list(
        enumerate(texts + texts[::3] + ["aaaaaaaa"] * 100 + [None, "A", "a ", "a\0"])
    )
    rows += [rows[-1], (None, "a"), (None, "zz"), (None, "zz"), (3, "an id reused")]
    docs = with_clashing_columns(documents(spark, rows))
    text = coalesce("text", lit("")).alias("text")
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert collect_sorted_tuples(
            exact_duplicate_groups(docs, text, block_bytes=3)
        ) == reference_exact_dedup(rows)


def test_dedup_keeps_one_row_with_max_id_and_compares_full_text(spark):
    long_text = generate_text(40_000, 0)
    rows = [
        (1, long_text),
        (2, f"{long_text}."),
        (3, long_text),
        (4, None),
        (5, ""),
        (5, ""),
        (6, long_text[:-1]),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs, block_bytes=2**16)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == [(2,), (3,), (5,), (6,)]


def test_symbols_with_hash_collisions_get_distinct_ids():
    placeholder_fields = dict.fromkeys(["_id", "_content", "position", "symbols"], 0)
    rows = [
        {**placeholder_fields, "route": 7, "symbol": symbol, "serial": serial}
        for serial, symbol in enumerate([b"a", b"a", b"b"])
    ]
    assigned, boundaries = exact_dedup._assign_run_ids(
        [pa.RecordBatch.from_pylist(rows)]
    )
    assert assigned["name"].to_pylist() == [0, 0, 2] and boundaries[
        "edge"
    ].to_pylist() == [b"a", b"b"]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
