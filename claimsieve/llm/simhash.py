"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct, when

from claimsieve.llm.components import connected_components
from claimsieve.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    select_distinct_documents,
    null_to_empty,
    project,
    materialize_and_clean_up,
)
from claimsieve.llm.gray_index import spanning_links
from claimsieve.operators.lookup import attach, matching
from claimsieve.sources.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a non-null text's 64-bit SimHash: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A shingle is `shingle_words`
    words joined by spaces and hashed with XXH64; repeated shingles count each time. A text with
    fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of documents whose fingerprints differ in at most
    `max_distance` bits. Texts are hashed in full; null, empty and blank texts share fingerprint 0.
    Duplicate rows are preserved. `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    component_id = when(col("first.has_id"), col("first._id")).alias("component_id")
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to exactly one row with its smallest id.

    All input columns are preserved, regardless of their names.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    is_canonical = struct(*DOC_KEY_COLUMNS) == struct(
        *[f"first.{name}" for name in DOC_KEY_COLUMNS]
    )
    return select_distinct_documents(
        docs, grouped.filter(is_canonical).select(*DOC_KEY_COLUMNS)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, key and fingerprint, with its group's canonical key in `first`."""

    def build_groups() -> DataFrame:
        fingerprint = simhash(null_to_empty("text"), shingle_words)
        hashed_docs = project(
            docs, doc_id=col("doc_id"), **document_key(), fingerprint=fingerprint
        )
        hashed_docs = materialize(hashed_docs)
        min_key = F.min(struct(*DOC_KEY_COLUMNS, isnotnull("doc_id").alias("has_id")))
        # Deduplicate fingerprints before indexing, so any number of copies takes one index entry.
        vertices = materialize(
            hashed_docs.groupBy("fingerprint").agg(min_key.alias("first"))
        )
        edges = materialize(spanning_links(vertices, max_distance).distinct())
        labels = connected_components(edges).toDF("fingerprint", "label")
        connected = materialize(matching(vertices, labels, "fingerprint"))
        component_keys = materialize(
            connected.groupBy("label").agg(F.min("first").alias("first"))
        )
        isolated = vertices.join(labels, "fingerprint", "left_anti")
        canonical_keys = (
            attach(connected, component_keys, "label")
            .drop("label")
            .unionByName(isolated)
        )
        return attach(hashed_docs, materialize(canonical_keys), "fingerprint")

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
