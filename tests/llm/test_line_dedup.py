"""Test edit distance, the similarity join and line deduplication against brute force on synthetic text."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    inline,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from claimsieve.llm import edit_join
from claimsieve.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
)
from claimsieve.llm.line_dedup import remove_repeated_lines, similar_line_pairs
from claimsieve.sources.workspace import materialize
from tests.llm.support import (
    documents,
    apply_random_edits,
    sort_nulls_last,
    levenshtein,
    generate_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.session import LARGE_DATA_CONF, settings

RESULT_COLUMNS = ("doc_id", "text", "exact_lines_removed", "near_lines_removed")


def are_near_duplicates(a, b, max_edits, chars_per_edit):
    threshold = min(max(len(a), len(b)) // chars_per_edit, max_edits)
    return (
        a and b and abs(len(a) - len(b)) <= threshold and levenshtein(a, b) <= threshold
    )


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_distance_matches_levenshtein_up_to_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 80]))) for _ in range(900)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, max_edits + 3), rng))
        for text in texts
    ]
    a, b = col("a"), col("b")
    actual = table(spark, [*pairs, (None, "a")], "a string, b string").select(
        a,
        b,
        banded_edit_distance(a, b, max_edits),
        passes_parity_filter(bigram_parity(a), bigram_parity(b), max_edits),
    )
    for left, right, distance, passes_filter in actual.collect():
        true_distance = max_edits + 1 if left is None else levenshtein(left, right)
        assert distance == min(true_distance, max_edits + 1), (left, right)
        assert passes_filter or true_distance > max_edits


@pytest.mark.parametrize(
    ("max_edits", "chars_per_edit"), [(1, 1), (2, 1), (3, 1), (2, 6)]
)
def test_similarity_join_finds_all_pairs_across_line_lengths(
    spark, max_edits, chars_per_edit
):
    rng = random.Random(max_edits)
    variant_groups = []
    for length in range(1, 130):
        base = "".join(rng.choices("abcdé", k=length))
        variant_groups.append(
            {
                apply_random_edits(base, num_edits, rng, "abé")
                for num_edits in [0, 1, *[max_edits] * 4]
            }
        )
    short_lines = {line for group in variant_groups[:16] for line in group}
    expected = {
        pair
        for lines in [short_lines, *variant_groups]
        for pair in itertools.combinations(sorted(lines), 2)
        if are_near_duplicates(*pair, max_edits, chars_per_edit)
    }
    docs = documents(spark, list(enumerate(sorted(set().union(*variant_groups)))))
    assert collect_sorted_tuples(
        similar_line_pairs(docs, max_edits, chars_per_edit)
    ) == sorted(expected)


def test_removes_exact_and_near_duplicate_lines(spark):
    long_text = generate_text(30_000, 0)
    rows = [
        (1, "Subscribe to our newsletter\nYes.\n\nthe first body"),
        (2, "another story here\nSubscribe to our newsletter\nYes!\n\nYes."),
        (3, "Subscribe to your newsletter!\n \nSubscribe to their newsletter"),
        (4, "Subscribe to your newsletter!!!"),
        (5, None),
        (6, ""),
        (7, "said only once\nsaid only once\n"),
        (7, "said only once\nsaid only once\n"),
        (8, long_text),
        (9, f"#{long_text[:-1]}"),
        (10, f"#{long_text[:90_000]}#{long_text[90_000:]}#"),
        (None, "the first body\nfrom a nameless row"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, *RESULT_COLUMNS[2:]]
    assert collect_sorted_tuples(cleaned, *RESULT_COLUMNS) == [
        (1, rows[0][1], 0, 0),
        (2, "another story here\nYes!\n", 2, 0),
        (3, " \nSubscribe to their newsletter", 0, 1),
        (4, "", 0, 1),
        (5, None, 0, 0),
        (6, "", 0, 0),
        *[(7, "said only once\n", 1, 0)] * 2,
        (8, long_text, 0, 0),
        (9, "", 0, 1),
        (10, rows[-2][1], 0, 0),
        (None, "from a nameless row", 1, 0),
    ]


def test_splitting_hot_segment_key_preserves_all_matches(spark):
    rng = random.Random(0)
    codes = ["".join(rng.choices("0123456789", k=6)) for _ in range(700)] + [
        "123456"
    ] * 400
    expected = []
    for doc_id, code in enumerate(codes):
        is_exact_duplicate = code in codes[:doc_id]
        is_near_duplicate = not is_exact_duplicate and any(
            levenshtein(code, other) <= 2 for other in codes[:doc_id]
        )
        text = (
            ""
            if is_exact_duplicate or is_near_duplicate
            else f"Posted by visitor {code}"
        )
        expected.append((doc_id, text, int(is_exact_duplicate), int(is_near_duplicate)))
    docs = documents(
        spark, [(n, f"Posted by visitor {code}") for n, code in enumerate(codes)]
    )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(
            remove_repeated_lines(docs), *RESULT_COLUMNS
        ) == sort_nulls_last(expected)
    assert 50 < sum(row[3] for row in expected) < 600


def test_repartitioning_hot_keys_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "_ENTRY_COST", 4)
    rng = random.Random(0)

    def generate_field():
        return "".join(rng.choices("abcdé", k=rng.randint(3, 5)))

    templates = [
        "Written by our guest {}{}",
        "{} has sent a message to {}",
        "From {} to {} by air",
    ]
    lines = [
        template.format(generate_field(), generate_field())
        for template in templates
        for _ in range(150)
    ]
    lines = sorted(
        {*lines, *[apply_random_edits(line, 2, rng, "abé") for line in lines]}
    )
    docs = documents(spark, list(enumerate(lines)))
    all_pairs = docs.select(col("text").alias("earlier")).crossJoin(docs.select("text"))
    expected = collect_sorted_tuples(
        all_pairs.filter("earlier < text AND levenshtein(earlier, text) <= 2")
    )
    assert (
        len(expected) > 400
        and collect_sorted_tuples(similar_line_pairs(docs)) == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(spark):
    prefix, suffix = [
        F.left(sha2(col("id").cast("string"), num_bits), lit(12))
        for num_bits in (256, 512)
    ]
    line = concat(
        prefix, lit(" has left a comment under the picture that was posted by "), suffix
    )
    lines = spark.range(20_000).select("id", line.alias("line"))
    keyed = materialize(edit_join.with_segment_keys(lines, 2, 1))
    entries = keyed.join(edit_join.find_shared_keys(keyed, ["id"], 2), "id")
    entries = materialize(entries.select("line", inline("meetings")))
    assert entries.agg(F.max("crowd")).first()[0] == 20_000
    assert edit_join.split_hot_keys(entries, 2).filter("crowd > 10").isEmpty()


def make_serial_number_lines(spark, num_lines, num_digits):
    serial_number = format_string(
        f"%0{num_digits}d", pmod(xxhash64("id"), lit(10**num_digits))
    )
    line = concat(lit("Your tracking reference number is "), serial_number)
    return spark.range(num_lines).select("id", line.alias("line"))


def test_lines_differing_by_serial_number_split_into_small_buckets(spark):
    keyed = materialize(
        edit_join.with_segment_keys(make_serial_number_lines(spark, 20_000, 9), 2, 6)
    )
    entries = keyed.join(edit_join.find_shared_keys(keyed, ["id"], 2), "id")
    entries = materialize(entries.select("line", inline("meetings")))
    assert edit_join.split_hot_keys(entries, 2).filter("crowd > 10").isEmpty()


def test_deletion_variants_preserve_all_pairs_across_length_threshold(spark):
    rng = random.Random(1)
    codes = ["".join(rng.choices("0123", k=rng.randint(0, 18))) for _ in range(1_500)]
    codes = sorted(
        {*codes, *[apply_random_edits(code, 2, rng, "01é") for code in codes]}
    )
    prefix = "A parcel is on its way to you, and its tracking number is "
    docs = documents(spark, [(n, prefix + code) for n, code in enumerate(codes)])
    codes_df = table(spark, [(code,) for code in codes], "code string")
    all_pairs = codes_df.toDF("earlier").crossJoin(codes_df).filter("earlier < code")
    expected = collect_sorted_tuples(
        all_pairs.filter("levenshtein(earlier, code, 2) >= 0")
    )
    assert len(codes) > 2 * edit_join._ENTRY_COST
    assert collect_sorted_tuples(similar_line_pairs(docs)) == [
        (prefix + a, prefix + b) for a, b in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
