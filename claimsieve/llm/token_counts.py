"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

Document and token counts are additive, so a change never requires recounting the corpus. An insert
adds its row, a delete subtracts the previously added row, and an update does both.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, grouping_id, lit

from claimsieve.llm.corpus import project, valid_utf8_text
from claimsieve.llm.tokenizing import BatchEncoder, broadcast_tokenizer
from claimsieve.sources.commits import Commit, CommitFolder
from claimsieve.sources.workspace import store

_GROUP_COLUMNS = ("tokenizer_version", "source", "lang")
_MEASURES = ("documents", "tokens")
_SCHEMA = (
    "tokenizer_version string, source string, lang string, documents long, tokens long"
)
_TOTALS = "totals"


def count_tokens(spark: SparkSession, tokenizer_file: str | None = None) -> Column:
    """Count tokens in the full `text` without adding special tokens; 0 for null or empty text."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            counts = [chunk_counts for _, chunk_counts in encoder.encode(texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count(valid_utf8_text())


def document_counts(
    docs: DataFrame, tokenizer_version: str, token_count: Column
) -> DataFrame:
    """Return each row's `doc_id`, `tokenizer_version`, `source`, `lang` and number of `tokens`.

    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    version = lit(tokenizer_version).alias("tokenizer_version")
    return docs.select(
        "doc_id", version, "source", "lang", token_count.cast("long").alias("tokens")
    )


def insert_delta(counts: DataFrame) -> DataFrame:
    """Build a delta that adds `document_counts` rows. Duplicates each count; null tokens are 0."""
    return _signed_counts(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Build a delta that retracts `document_counts` rows, which must match the inserted values."""
    return _signed_counts(counts, -1)


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build a delta that replaces rows to update their counts, source, language or version."""
    return delete_delta(before).unionByName(insert_delta(after))


class TokenLedger:
    """Running totals persisted in a folder. Supports only one writer at a time.

    Each batch writes only its aggregated delta and commits atomically. Every `snapshot_every`-th
    batch also writes a snapshot of the totals, so a read never sums more than that many deltas.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot_every: int = 20
    ) -> None:
        self._spark = spark
        self._commits = CommitFolder(spark, folder)
        self._snapshot_every = snapshot_every

    def apply(self, batch_id: str | int, delta: DataFrame) -> bool:
        """Commit a delta idempotently by `batch_id`, and return whether the batch was new.

        Batches may be replayed or arrive out of order. A batch that fails midway has no visible
        effect and can be retried. An empty delta is committed and leaves the totals unchanged.
        """
        delta_name = f"delta-{hashlib.sha256(str(batch_id).encode()).hexdigest()}"
        commits = self._commits.commits()
        if any(delta_name in commit.parts for commit in commits):
            return False

        def write_batch(path: str) -> None:
            net_delta = store(_summed(delta), f"{path}/{delta_name}")
            if (len(commits) + 1) % self._snapshot_every == 0:
                store(
                    _summed(self._live_rows(commits).unionByName(net_delta)),
                    f"{path}/{_TOTALS}",
                )

        self._commits.commit(write_batch)
        return True

    def totals(self) -> DataFrame:
        """Return total `documents` and `tokens` per tokenizer version, source and language.

        Null is a valid grouping value. Groups whose totals net to zero are omitted. Totals can be
        temporarily negative if a delete is applied before its insert.
        """
        return _summed(self._live_rows(self._commits.commits()))

    def rollup(self) -> DataFrame:
        """Return `totals` plus per-version subtotals by source, by language and overall.

        `level` identifies the grouping set: `source_lang`, `source`, `lang` or `all`.
        """
        version, source, lang = _GROUP_COLUMNS
        grouping_sets = [
            [version, source, lang],
            [version, source],
            [version, lang],
            [version],
        ]
        level = lit(["source_lang", "source", "lang", "all"])[grouping_id()].alias(
            "level"
        )
        sums = [F.sum(name).alias(name) for name in _MEASURES]
        return (
            self.totals().groupingSets(grouping_sets, *_GROUP_COLUMNS).agg(level, *sums)
        )

    def _live_rows(self, commits: list[Commit]) -> DataFrame:
        """Read the latest snapshot and all deltas committed after it."""
        paths = []
        for commit in reversed(commits):
            if _TOTALS in commit.parts:
                paths.append(f"{commit.path}/{_TOTALS}")
                break
            paths += [
                f"{commit.path}/{part}"
                for part in commit.parts
                if part.startswith("delta-")
            ]
        return self._spark.read.schema(_SCHEMA).parquet(*paths)


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    return project(
        counts,
        **{name: col(name).cast("string") for name in _GROUP_COLUMNS},
        documents=lit(sign).cast("long"),
        tokens=sign * coalesce(col("tokens").cast("long"), lit(0)),
    )


def _summed(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*_GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    return totals.filter((col("documents") != 0) | (col("tokens") != 0))
