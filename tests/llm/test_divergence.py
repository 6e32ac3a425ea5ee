"""Test source divergences against a pure-Python reference implementation. All text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from claimsieve.llm.divergence import parts_per_billion, source_divergences
from claimsieve.llm.stripes import term_stripes
from tests.llm.support import (
    documents,
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_audit(rows, min_documents, top_terms):
    findings = []
    for lang in {row[2] or "" for row in rows}:
        tokenized_docs = [
            (row[3] or "", extract_terms(row[1]))
            for row in rows
            if (row[2] or "") == lang
        ]
        doc_freq = Counter(term for _, terms in tokenized_docs for term in set(terms))
        vocab = {term for term, count in doc_freq.items() if count >= min_documents}
        source_counts = {source: Counter() for source, _ in tokenized_docs}
        for source, terms in tokenized_docs:
            source_counts[source].update(term for term in terms if term in vocab)

        def smoothed_distribution(counts):
            total = counts.total() + 2 * len(vocab)
            return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

        def term_divergence(p, q, term):
            return (p[term] - q[term]) ** 2 // (p[term] + q[term])

        baseline = smoothed_distribution(sum(source_counts.values(), Counter()))
        distributions = {
            source: smoothed_distribution(counts)
            for source, counts in source_counts.items()
        }
        for source, p in distributions.items():
            others = {other: q for other, q in distributions.items() if other != source}
            pairs = {
                other: sum(term_divergence(p, q, term) for term in vocab)
                for other, q in others.items()
            }
            terms = {
                term: term_divergence(p, baseline, term)
                for term in source_counts[source]
                if p[term] > baseline[term]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                findings += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sort_nulls_last(findings)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = ["web"] * 4 + ["books", "news", "", None, "émoji😀", "￮"]
    regular_rows = [
        (
            doc_id,
            generate_text(rng.randint(0, 60), doc_id, lang),
            lang,
            rng.choice(sources),
        )
        for doc_id, lang in enumerate(rng.choices(["en", "de"], k=150))
    ]
    tied_terms_text = "Tie_b tie-A ÉCLAIR éclair KK 😀 ￮ x y a\0b"
    return [
        *regular_rows,
        *[(200, tied_terms_text, None, "tied")] * 4,
        (201, "other words", "", "plain"),
        (None, None, "en", "silent"),
        (202, "", "fr", "a"),
        (203, "12 + 34", "fr", "b"),
        (204, "alone alone", "ru", "only"),
        (205, generate_text(60_000, 1) + " th", "en", "long"),
    ]


@pytest.mark.parametrize(("min_documents", "top_terms"), [(10, 10), (3, 50)])
def test_divergences_match_reference(spark, rows, min_documents, top_terms):
    docs = with_clashing_columns(documents(spark, rows))
    actual = source_divergences(docs, min_documents, top_terms)
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert collect_sorted_tuples(actual) == reference_audit(
        rows, min_documents, top_terms
    )


def test_results_are_independent_of_spilling_sharding_and_batch_size(spark, rows):
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        actual = source_divergences(documents(spark, rows[:-1], 5), 2, 3, task_cells=60)
    assert collect_sorted_tuples(actual) == reference_audit(rows[:-1], 2, 3)


def test_sharding_many_sources_handles_shards_without_stripes(spark):
    texts_by_lang = {"en": ["a b", "a a c", "b", ""], "fr": ["1 + 2"]}
    rows = [
        (doc_id, texts[doc_id % len(texts)], lang, f"host {doc_id % 130}")
        for lang, texts in texts_by_lang.items()
        for doc_id in range(300)
    ]
    assert collect_sorted_tuples(
        source_divergences(documents(spark, rows))
    ) == reference_audit(rows, 10, 10)


def test_stripes_contain_document_frequency_and_per_source_term_counts(spark):
    docs = documents(
        spark, [(1, "A a,b", "en", "x"), (1, "A a,b", "en", "x"), (2, "a", "en", "y")]
    )
    stripes = {
        row.term: (row.documents, dict(zip(row.sources, row.counts)))
        for row in term_stripes(docs).collect()
    }
    assert stripes == {"a": (3, {"x": 4, "y": 1}), "b": (2, {"x": 2})}


def test_parts_per_billion_is_exact_for_trillions_of_terms():
    counts = [1, 7 * 10**12 + 1, 3 * 10**13 - 1, 3 * 10**13]
    total = 3 * 10**13
    assert parts_per_billion(np.array(counts), total).tolist() == [
        10**9 * count // total for count in counts
    ]


def test_partitions_without_terms_produce_no_stripes(spark):
    assert (
        term_stripes(documents(spark, [(1, None), (2, ""), (3, "1 + 2")])).collect()
        == []
    )


def test_empty_input_returns_no_divergences(spark):
    assert source_divergences(documents(spark, [])).collect() == []
