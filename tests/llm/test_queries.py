"""Tests for the predefined queries on the sample tables."""

import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from claimsieve.llm import queries
from claimsieve.llm.corpus import read_corpus_table
from claimsieve.plans.definitions import load_sql_definition
from tests.llm.support import components, documents, collect_sorted_tuples
from tests.support.comparison import assert_same_table


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(
            connection.sql(load_sql_definition(name, queries.SQL_FOLDER))
        )
    assert_same_table(getattr(queries, name)(spark, sample_dir), expected)


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    rows = (
        queries.predicted_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, sample_dir, tmp_path):
    read_corpus_table(spark, sample_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flip_expr = "if(crc32(cast(doc_id AS string)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    assert_same_table(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_dir):
    larger_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    scores_df = queries.toxicity_scores(spark, larger_dir).filter("held_out")
    labeled_df = scores_df.join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    confusion = Counter(collect_sorted_tuples(labeled_df, "toxic", "predicted"))
    assert (
        confusion[1, 1] > 4 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    )


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        collect_sorted_tuples(read_corpus_table(spark, sample_dir), "doc_id", "text")
    )


def test_simhash_components_group_hex_fingerprints_within_three_bits(
    spark, sample_dir, texts
):
    def compute_simhash(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        hashes = [
            xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles if shingle
        ]
        bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
        return sum(1 << bit for bit in bits)

    simhashes = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ]
    groups = components(simhashes, edges)
    expected = [
        (doc_id, f"{simhash:016x}", groups[doc_id])
        for doc_id, simhash in simhashes.items()
    ]
    assert (
        collect_sorted_tuples(queries.simhash_components(spark, sample_dir)) == expected
    )


def test_line_deduplication_removes_and_counts_duplicates(spark, sample_dir, texts):
    def get_nonblank_lines(text):
        return [line for line in text.split("\n") if re.search(r"[^ \t\r\v\f]", line)]

    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    for doc_id, text, num_exact, num_near in rows:
        assert len(get_nonblank_lines(text)) + num_exact + num_near == len(
            get_nonblank_lines(texts[doc_id])
        )
    input_lines = [line for text in texts.values() for line in get_nonblank_lines(text)]
    output_lines = [line for row in rows for line in get_nonblank_lines(row.text)]
    assert len(rows) == len(texts) and len(output_lines) == len(set(output_lines))
    assert (
        sum(row.exact_lines_removed for row in rows)
        == len(input_lines) - len(set(input_lines))
        > 0
    )


def test_source_mix_reapplies_cap_after_redistributing_excess(spark, tmp_path):
    counts = {"a": 1_000, "b": 140, "c": 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "made up\ttext", "en", source) for n, source in enumerate(sources)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed_rows = queries.source_mix(spark, str(tmp_path)).collect()
    # Without caps, c would get 1,800 of the 3,600 words and b 1,200. Capping c at 540 would
    # raise b to 2,040, so b must be capped too.
    targets = {"a": 1_800, "b": 1_260, "c": 540}
    sampled_words = Counter()
    for row in mixed_rows:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (3, 3 * counts[source]) and row.taken in (
            0,
            3,
            6,
            9,
        )
        assert row.target == pytest.approx(targets[source])
        sampled_words[source] += row.taken
    assert sampled_words == targets


def test_packed_pieces_include_token_id_checksums(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
