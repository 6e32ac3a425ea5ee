"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsieve.sources.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' temporary and output columns.
CLASHING_NAMES = (
    "_id _content _aside_0 _origin _salt _source position line name size rate copies Score "
    "predicted fingerprint label first serial density found length offset with.dot"
).split()

_SYLLABLES = {
    "en": "th he an in er on re ed nd ha at ou ing tion".split(),
    "de": "sch ung ein ich ach keit ö ü ß ge be pf tz".split(),
    "ru": "ко ро ва ни ст пр ль жи ще ый ую".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of a language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples, padding short rows with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return table(spark, padded_rows, DOCUMENT_SCHEMA, partitions)


def table(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a coalesced DataFrame, materialized so later jobs read it without Python workers."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_NAMES])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return sort_nulls_last(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with the standard dynamic programming algorithm."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            indel_cost = min(previous_row[j + 1], current_row[-1]) + 1
            current_row.append(
                min(previous_row[j] + (left_char != right_char), indel_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abé😀 "
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to `text`."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def components(vertices, edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    groups = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {vertex: min(group) for vertex, group in groups.items()}
