"""Test normalization, lexicon matching and training on synthetic insults and obfuscations."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimsieve.llm.lexicon import LexiconMatcher, normalize_words
from claimsieve.llm.toxicity import ToxicityModel
from tests.llm.support import (
    documents,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, words",
    [
        ("ID10T!! $tup!d, m0r0n", "idiot stupid moron"),
        ("іdіоt ｉｄｉｏｔ id​iot ΙDΙΟΤ", "idiot idiot idiot idiot"),
        ("@someone paid $455 in 2024!", "someone paid 455 in 2024"),
        ("Größe élève", "grösse élève"),
    ],
)
def test_normalizes_obfuscated_words_and_preserves_plain_words(text, words):
    assert normalize_words(text) == words.split()


@pytest.mark.parametrize(
    "text, entries",
    [
        ("you jerk, jerk!", ["jerk", "jerk"]),
        ("a knee-jerk answer by a jerk", ["jerk"]),
        ("beef jerky", []),
        ("idiotic, but not an idiom", ["idio*"]),
        ("what a 1oser", ["loser"]),
        ("shut\n up", ["shut up"]),
    ],
)
def test_matcher_handles_words_stems_phrases_and_exceptions(text, entries):
    weights = {"jerk": 0.5, "idio*": 1.0, "loser": 0.5, "shut": 0.1, "shut up": 0.4}
    matcher = LexiconMatcher(weights, ["knee jerk", "idiom"])
    assert [entry for _, entry in matcher.hits(normalize_words(text))] == entries


@given(
    st.lists(
        st.sampled_from("knee jerk jerky idiot idiom shut up the".split()), max_size=12
    )
)
def test_automaton_matches_brute_force(words):
    weights = {
        "jerk": 0.5,
        "idio*": 1.0,
        "shut": 0.1,
        "shut up": 0.4,
        "up the jerk*": 0.2,
    }
    exceptions = ["knee jerk", "idiom"]

    def find_spans(entry):
        num_words = len(entry.split())
        pattern = entry.rstrip("*")
        for start in range(len(words)):
            ngram = " ".join(words[start : start + num_words])
            if ngram == pattern or (entry.endswith("*") and ngram.startswith(pattern)):
                yield start, start + num_words

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    best_hits = {}
    for entry in sorted(weights, key=weights.get):
        for start, end in find_spans(entry):
            if not any(
                lower <= start and end <= upper for lower, upper in exception_spans
            ):
                best_hits[start] = (weights[entry], entry)
    assert LexiconMatcher(weights, exceptions).hits(words) == [
        best_hits[pos] for pos in sorted(best_hits)
    ]


def test_fit_handles_edge_cases_and_respects_max_examples(spark):
    rows = [
        (n, f"{generate_text(30, n)} {'zorblat' * (n % 4 == 0)}") for n in range(120)
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (200, ""), (201, None)]))
    labels_df = table(
        spark, [(n, int(n % 4 == 0)) for n in (*range(120), 200, 201)], LABEL_SCHEMA
    )
    labels_df = with_clashing_columns(labels_df)
    assert "zorblat" in ToxicityModel().fit(docs_df, labels_df).weights
    assert ToxicityModel().fit(docs_df, labels_df, max_examples=1) == ToxicityModel()
    assert ToxicityModel().fit(documents(spark, []), labels_df) == ToxicityModel()
    assert (
        ToxicityModel().fit(docs_df.filter("doc_id >= 200"), labels_df)
        == ToxicityModel()
    )


def test_scores_increase_with_hits_decrease_with_length_and_cover_full_text(spark):
    texts = [
        "idiot moron",
        "idiot here",
        "idiot " + generate_text(300, 0),
        generate_text(200_000, 1) + " idiot",
    ]
    rows = [*enumerate([*texts, generate_text(50, 2), "", None]), (None, texts[0])]
    docs_df = with_clashing_columns(documents(spark, rows))
    _, scores, predicted = zip(
        *collect_sorted_tuples(
            ToxicityModel().score(docs_df), "doc_id", "score", "predicted"
        )
    )
    assert 1 > scores[0] > scores[1] > scores[2] > 0.7 > scores[3] > 0
    assert scores[4:] == (0, 0, 0, scores[0]) and predicted == (1, 1, 1, 0, 0, 0, 0, 1)


def test_fit_learns_new_insults_and_generalizes_to_unseen_suffixes(spark):
    rng = random.Random(0)

    def make_text(n):
        suffixes = "abcdef" if n < 300 else "uvwxyz"
        insults = [f"zorblat{suffix}" for suffix in rng.sample(suffixes, 2)]
        extra_words = insults if n % 5 == 0 else ["zorblatine"] if n % 50 == 1 else []
        return " ".join([generate_text(60, n), *extra_words, generate_text(20, -n)])

    docs_df = documents(spark, [(n, make_text(n)) for n in range(450)] + [(None, None)])
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 0),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    model = ToxicityModel().fit(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert "zorblat*" in model.weights and "zorblatine" in model.exceptions
    held_out_df = model.score(docs_df.filter("doc_id >= 300"))
    assert collect_sorted_tuples(held_out_df, "doc_id", "predicted") == [
        (n, n % 5 == 0) for n in range(300, 450)
    ]


def test_fit_learns_every_entry_with_sufficient_support(spark):
    insults = list(map("".join, itertools.product("bcdfghjkmnpqr", repeat=4)))[:21_000]
    toxic_texts = [
        " ".join(insults[n::4_200]) + "." * dots
        for n in range(4_200)
        for dots in range(8)
    ]
    clean_texts = [
        " ".join(str(10**9 + n) for n in range(1_000)) + "." * dots
        for dots in range(300)
    ]
    docs_df = documents(spark, list(enumerate(toxic_texts + clean_texts)))
    labels_df = docs_df.select(
        "doc_id", (docs_df.doc_id < len(toxic_texts)).alias("toxic")
    )
    model = ToxicityModel({}, ()).fit(docs_df, labels_df)
    assert {entry.rstrip("*") for entry in model.weights} >= set(insults)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fit_leaves_model_unchanged_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "some words")])
    assert (
        ToxicityModel().fit(docs_df, table(spark, labels, LABEL_SCHEMA))
        == ToxicityModel()
    )


def test_score_handles_empty_lexicon_and_empty_input(spark):
    assert collect_sorted_tuples(
        ToxicityModel({}, ()).score(documents(spark, [(1, "idiot")])), "score"
    ) == [(0,)]
    assert ToxicityModel().score(documents(spark, [])).isEmpty()
