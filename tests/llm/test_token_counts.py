"""Test batch encoding against the tokenizer, and the token ledger against hand-computed totals."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from claimsieve.llm import tokenizing
from claimsieve.llm.token_counts import (
    TokenLedger,
    delete_delta,
    document_counts,
    insert_delta,
    update_delta,
    count_tokens,
)
from claimsieve.llm.tokenizing import BatchEncoder
from tests.llm.support import (
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

TOKEN_COUNT_SCHEMA = "tokenizer_version string, source string, lang string, tokens long"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sa1.é世😀\0",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(coders, texts):
    encoder, tokenizer = coders
    batches = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        text_ids.tolist()
        for ids, counts in batches
        for text_ids in np.split(ids, counts.cumsum()[:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pretokenization_mismatch_raises(monkeypatch):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    monkeypatch.setattr(tokenizing, "_IS_PUNCTUATION", tokenizing._IS_LETTER)
    with pytest.raises(RuntimeError, match="other ids"):
        list(BatchEncoder(tokenizer_json).encode(pa.array(["whole words"])))


def test_incremental_totals_match_full_recount(spark, tmp_path):
    def make_counts_df(rows):
        return document_counts(documents(spark, rows), "v1", count_tokens(spark))

    rows = [
        (n, generate_text(n % 9, n), ["en", None][n % 2], "abc"[n % 3])
        for n in range(60)
    ]
    updated_rows = [
        (n, generate_text(5, -n), "de", source) for n, _, _, source in rows[10:25]
    ]
    ledger = TokenLedger(spark, str(tmp_path), snapshot_every=2)
    ledger.apply("load", insert_delta(make_counts_df(rows)))
    ledger.apply("purge", delete_delta(make_counts_df(rows[:10])))
    for _ in range(2):
        ledger.apply(
            "rewrite",
            update_delta(make_counts_df(rows[10:25]), make_counts_df(updated_rows)),
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    counts_by_group = {}
    for _, text, lang, source in updated_rows + rows[25:]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        counts_by_group.setdefault(("v1", source, lang), []).append(len(ids))
    expected = {
        (*group, len(counts), sum(counts)) for group, counts in counts_by_group.items()
    }
    assert set(collect_sorted_tuples(ledger.totals())) == expected


def test_trailing_whitespace_is_encoded_independently_of_next_text(coders):
    assert_same_token_ids(
        coders, ["", "\n\n", "'", "one\n\n", "", "two \n", "3", " ", "four."]
    )


def test_whitespace_before_special_token_is_not_split_or_merged_across_texts(coders):
    assert_same_token_ids(
        coders, ["one\n", "\n<|endoftext|>", "two\n\n<|endoftext|> three"]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_ids_match_tokenizer_for_arbitrary_whitespace(coders, texts):
    assert_same_token_ids(coders, texts)


def test_ids_match_tokenizer_for_common_alphabets(coders):
    assert_same_token_ids(
        coders, [f"a{char}b {char}, {char}a. " for char in map(chr, range(0x600))]
    )


def test_ids_match_tokenizer_across_batches(coders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 5000)
    assert_same_token_ids(
        coders, [generate_text(n * n * 20, n, "de") for n in range(12)] + [""]
    )


def test_counts_tokens_without_truncation(spark):
    rows = [(1, "Hello world"), (2, None), (3, ""), (None, " the" * 200_000)]
    docs_df = with_clashing_columns(documents(spark, rows))
    counts_df = document_counts(docs_df, "v1", count_tokens(spark))
    assert collect_sorted_tuples(counts_df, "doc_id", "tokens") == [
        (1, 2),
        (2, 0),
        (3, 0),
        (None, 200_000),
    ]


def test_ledger_applies_inserts_deletes_and_updates_idempotently(spark, tmp_path):
    def make_counts_df(*rows):
        return with_clashing_columns(table(spark, list(rows), TOKEN_COUNT_SCHEMA))

    web_row = ("v1", "web", "en", 10)
    book_row = ("v1", "books", "de", 7)
    null_row = ("v1", None, None, None)
    deltas = {
        "load": insert_delta(
            make_counts_df(web_row, web_row, book_row, null_row, ("v2", "web", "en", 8))
        ),
        9: update_delta(
            make_counts_df(web_row), make_counts_df(("v1", "web", "fr", 12))
        ),
        "nothing": insert_delta(make_counts_df()),
        "a/b *": delete_delta(make_counts_df(book_row)),
        3: update_delta(
            make_counts_df(web_row), make_counts_df(("v1", "web", "en", 11))
        ),
    }
    for is_new in (True, False):
        for batch_id, delta in deltas.items():
            ledger = TokenLedger(spark, str(tmp_path), snapshot_every=2)
            assert ledger.apply(batch_id, delta) == is_new
    assert collect_sorted_tuples(ledger.totals()) == [
        ("v1", "web", "en", 1, 11),
        ("v1", "web", "fr", 1, 12),
        ("v1", None, None, 1, 0),
        ("v2", "web", "en", 1, 8),
    ]
    rollup_df = ledger.rollup().filter(
        "tokenizer_version = 'v1' AND level IN ('source', 'all')"
    )
    assert collect_sorted_tuples(
        rollup_df, "level", "source", "documents", "tokens"
    ) == [
        ("all", None, 3, 23),
        ("source", "web", 2, 23),
        ("source", None, 1, 0),
    ]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = table(spark, [("v1", "web", "en", 5)], TOKEN_COUNT_SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        ledger.apply(
            1, insert_delta(counts_df.withColumn("tokens", raise_error("lost")))
        )
    assert ledger.totals().isEmpty() and ledger.rollup().isEmpty()
    assert ledger.apply(1, insert_delta(counts_df))
    assert collect_sorted_tuples(ledger.totals()) == [("v1", "web", "en", 1, 5)]
