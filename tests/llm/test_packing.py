"""Test sequence packing against a naive best-fit decreasing reference and for lossless round trips."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimsieve.llm.best_fit import best_fit_runs
from claimsieve.llm.packing import pack_documents, place_pieces
from tests.llm.support import (
    documents,
    sort_nulls_last,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id long, start long, length long"


def reference_sequence_lengths(chunk_lengths, window):
    sequence_lengths = []
    for length in sorted(chunk_lengths, reverse=True):
        best_fit_length = max(
            (used for used in sequence_lengths if used + length <= window), default=0
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None)
@given(st.integers(1, 40), st.data())
def test_best_fit_runs_match_per_chunk_packing(window, data):
    length_counts = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 15))
    )
    sequence_lengths = Counter()
    packed_counts = Counter()
    for run in best_fit_runs(length_counts, window):
        assert run.first_piece == packed_counts[run.length]
        packed_counts[run.length] += run.count
        for chunk_index in range(run.count):
            sequence_id = run.first_sequence + chunk_index // run.each
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + chunk_index % run.each * run.length
            )
            sequence_lengths[sequence_id] += run.length
    assert packed_counts == length_counts and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert sorted(sequence_lengths.values()) == reference_sequence_lengths(
        packed_counts.elements(), window
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    length_counts = {length: 10**12 // length + length for length in range(1, 1025)}
    assert len(best_fit_runs(length_counts, 1024)) < 10 * 1024


def test_packing_round_trip_preserves_all_tokens(spark):
    rows = [(n, generate_text(n * 3 % 70, n)) for n in range(120)]
    rows += [
        (200, None),
        (201, generate_text(20_000, 1, "ru")),
        (None, "nameless"),
        rows[5],
        rows[5],
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]

    sequences = pack_documents(
        with_clashing_columns(documents(spark, rows)), window=64
    ).collect()
    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (sequence.tokens if sequence.tokens.bit_count() == 1 else 64)
        assert not any(ids[sequence.tokens :])
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    assert sort_nulls_last(actual) == sort_nulls_last(expected)
    expected_lengths = reference_sequence_lengths(
        [len(ids) for *_, ids in expected], 64
    )
    assert sorted(sequence.tokens for sequence in sequences) == expected_lengths


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(n, 0, n % 4 + 1) for n in range(60)]
    baseline = place_pieces(table(spark, rows, PIECE_SCHEMA), 7)
    assert collect_sorted_tuples(baseline) == collect_sorted_tuples(
        place_pieces(table(spark, rows[::-1], PIECE_SCHEMA, partitions=1), 7)
    )


def test_oversized_chunk_raises_and_empty_input_returns_no_sequences(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        place_pieces(table(spark, [(1, 0, 9)], PIECE_SCHEMA), 8)
    assert pack_documents(documents(spark, [])).isEmpty()
