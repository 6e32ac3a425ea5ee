"""Test hierarchical residual packing against the tokenizer and naive best fit on synthetic text."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimsieve.llm.corpus import read_corpus_table
from claimsieve.llm.packing import assemble_sequences
from claimsieve.llm.queries import best_fit_pieces
from claimsieve.llm.residual_packing import (
    pack_best_fit,
    pack_hierarchically,
    split_documents,
)
from tests.llm.support import (
    documents,
    sort_nulls_last,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_sequence_lengths(lengths, capacity):
    bin_sizes = []
    for length in lengths:
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes.remove(max(candidates))
        bin_sizes.append(max(candidates, default=0) + length)
    return sorted(bin_sizes)


def validated_sequence_lengths(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return their sorted lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return sorted(end_offsets.values())


def make_pieces(spark, lengths):
    return table(spark, list(enumerate(lengths)), "doc_id long, length long")


@given(st.lists(st.integers(1, 70)))
def test_best_fit_matches_brute_force(lengths):
    bin_ids, offsets = pack_best_fit(lengths, 70)
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in zip(bin_ids, offsets, lengths):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += length
    assert sorted(bin_sizes.values()) == reference_sequence_lengths(lengths, 70)


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    rows = [(n, " a" * n) for n in (14, 15, 16, 31, 32)]
    rows += [(1, None), (2, ""), (None, "é😀\n\n"), (3, "twice"), (3, "twice")]
    rows.append((4, generate_text(9_000, 4)))
    pieces_df = split_documents(
        with_clashing_columns(documents(spark, rows)), capacity=16
    )
    packed_df = pack_hierarchically(pieces_df, 16)
    assert collect_sorted_tuples(packed_df, *pieces_df.columns) == sort_nulls_last(
        reference_pieces(rows, 16)
    )
    validated_sequence_lengths(packed_df, 16)


def test_documents_round_trip_through_assembled_sequences(spark):
    rows = [(n, generate_text(n % 23, n)) for n in range(80)]
    pieces_df = split_documents(documents(spark, rows), capacity=32)
    packed_df = pack_hierarchically(pieces_df, 32, task_items=16, fan_in=4)
    actual = [
        (
            piece.doc_id,
            piece.start,
            bytes(sequence.ids[4 * piece.offset :][: 4 * piece.length]),
        )
        for sequence in assemble_sequences(packed_df, 32, pad_id=2).collect()
        for piece in sequence.pieces
    ]
    assert sorted(actual) == [piece[::2] for piece in reference_pieces(rows, 32)]


def test_hierarchical_packing_is_nearly_as_dense_as_single_task_packing(spark):
    rng = random.Random(2)
    lengths = sorted(
        min(100, math.ceil(rng.lognormvariate(3, 1))) for _ in range(3_000)
    )
    pieces_df = make_pieces(spark, lengths)
    baseline = reference_sequence_lengths(lengths[::-1], 100)
    assert (
        validated_sequence_lengths(pack_hierarchically(pieces_df, 100), 100) == baseline
    )
    with settings(spark, LARGE_DATA_CONF):
        packed_df = pack_hierarchically(
            pieces_df, 100, nearly_full=1, task_items=150, fan_in=3
        )
    bin_sizes = validated_sequence_lengths(packed_df, 100)
    assert collect_sorted_tuples(packed_df, "doc_id", "length") == list(
        enumerate(lengths)
    )
    assert len(bin_sizes) <= 1.01 * len(baseline) and bin_sizes[0] + bin_sizes[1] > 100


def test_underfull_bins_are_merged_at_every_level(spark):
    packed_df = pack_hierarchically(
        make_pieces(spark, [1] * 60), 64, task_items=8, fan_in=2
    )
    assert validated_sequence_lengths(packed_df, 64) == [60]


def test_unmergeable_bins_do_not_block_merging_smaller_bins(spark):
    lengths = [70] * 300 + [55, 40]
    packed_df = pack_hierarchically(
        make_pieces(spark, lengths), 100, task_items=20, fan_in=4
    )
    assert validated_sequence_lengths(packed_df, 100) == [70] * 300 + [95]


def test_packing_handles_extra_columns_empty_input_and_invalid_lengths(spark):
    pieces_df = make_pieces(spark, [3, 4]).selectExpr(
        "*", "'a' AS item", "'b' AS bin", "'c' AS offset"
    )
    assert collect_sorted_tuples(
        pack_hierarchically(pieces_df), "item", "bin", "offset"
    ) == [
        ("a", "b", 0),
        ("a", "b", 4),
    ]
    assert pack_hierarchically(split_documents(documents(spark, []))).collect() == []
    for length in (None, 0, 1025):
        with pytest.raises(ValueError, match="every length"):
            pack_hierarchically(make_pieces(spark, [5, length]))


def test_best_fit_pieces_has_correct_checksums_and_low_padding_overhead(
    spark, sample_dir
):
    rows = collect_sorted_tuples(read_corpus_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in reference_pieces(rows, 1024)
    ]
    packed_df = best_fit_pieces(spark, sample_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_nulls_last(expected)
    bin_sizes = validated_sequence_lengths(packed_df, 1024)
    assert len(bin_sizes) <= 1.02 * math.ceil(sum(bin_sizes) / 1024)
