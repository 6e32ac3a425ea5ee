"""Atomic commits for job output.

A job writes its tables to a new numbered subfolder and then creates a marker file there. Readers
ignore subfolders without the marker, so partial output from a failed job is never visible.
Nothing is renamed or overwritten, which makes this safe on object stores. Each folder supports
only one writer at a time.
"""

import functools
import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from claimsieve.functions.names import named
from claimsieve.sources.folders import Folder, OwnedFolder
from claimsieve.sources.workspace import PARQUET_OPTIONS, run_concurrently, small_splits


@dataclass(frozen=True)
class Partitioned:
    """A table to be written partitioned by a low-cardinality column."""

    rows: DataFrame
    by: str


# Tables to write as Parquet, keyed by name, or a callback that writes to a given folder.
CommitContent = Mapping[str, DataFrame | Partitioned] | Callable[[str], None]

_COMMIT_MARKER = "_COMMITTED"

# Data files do not preserve a partition column's type and position, or an empty table's schema.
_SCHEMA_FILE = "_schema.json"

_COMMIT_NAME_PATTERN = r"(\d{10})-[0-9a-f]{32}"

# Commits written by this process, keyed by path. Only these may be deleted.
_owned_commits: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class Commit:
    """The committed output of one job run or streaming micro-batch."""

    spark: SparkSession
    path: str
    number: int
    parts: frozenset[str]

    def read(self, table: str) -> DataFrame:
        """Read one of the commit's Parquet tables."""
        folder = Folder(self.spark, f"{self.path}/{table}")
        if (schema_json := folder.read_text(_SCHEMA_FILE)) is None:
            return self.spark.read.parquet(folder.path)
        schema = StructType.fromJson(json.loads(schema_json))
        df = self.spark.read.schema(schema).parquet(folder.path)
        return (
            df if df.columns == schema.names else df.select(*map(named, schema.names))
        )


class CommitFolder:
    """A folder of commits. Read the latest as a snapshot, or all as an append-only table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._complete: dict[str, Commit] = {}

    def commits(self, before: int | None = None) -> list[Commit]:
        """List completed commits, oldest first, optionally only those numbered below `before`."""
        names = self._folder.names()
        for name in set(names) - self._complete.keys():
            match = re.fullmatch(_COMMIT_NAME_PATTERN, name)
            path = f"{self._folder.path}/{name}"
            entries = frozenset(Folder(self._spark, path).names() if match else ())
            if _COMMIT_MARKER in entries:
                self._complete[name] = Commit(
                    self._spark, path, int(match[1]), entries - {_COMMIT_MARKER}
                )
        completed = [self._complete[name] for name in names if name in self._complete]
        return [
            commit for commit in completed if before is None or commit.number < before
        ]

    def latest(self, before: int | None = None) -> Commit:
        """Return the latest completed commit, optionally among those numbered below `before`."""
        commits = self.commits(before)
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        return commits[-1]

    def next_number(self) -> int:
        """Return the number after that of the latest completed commit, or 0 if there is none."""
        return max((commit.number for commit in self.commits()), default=-1) + 1

    def commit(self, content: CommitContent, number: int | None = None) -> Commit:
        """Write the content as commit `number`, which defaults to the next number.

        If the folder has already reached `number`, skip the write and return the latest commit.
        Streams pass their batch ID, which makes replaying a batch idempotent.
        """
        if number is None:
            number = self.next_number()
        elif number < self.next_number():
            return self.latest()
        folder = OwnedFolder(self._spark, self._folder.path, f"{number:010d}")
        if callable(content):
            content(folder.path)
        else:
            writes = [
                functools.partial(_write_table, folder, *table)
                for table in content.items()
            ]
            run_concurrently(self._spark, *writes)
        folder.touch(_COMMIT_MARKER)
        _owned_commits[folder.path] = folder
        return self.latest()

    def replace(
        self, content: CommitContent, number: int | None = None, *, keep: int = 1
    ) -> Commit:
        """Commit a snapshot and discard older ones, retaining `keep` for any active readers."""
        commit = self.commit(content, number)
        self.discard(before=commit.number - keep)
        return commit

    def discard(self, before: int, spared: Collection[Commit] = ()) -> None:
        """Delete this process's commits numbered below `before`, except those in `spared`."""
        for commit in self.commits(before):
            if commit.path in _owned_commits and commit not in spared:
                _owned_commits.pop(commit.path).remove()

    def read_all(
        self,
        table: str,
        schema: StructType | str,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Read a table across `commits` (default: all). The result is empty if there are none."""
        selected = self.commits() if commits is None else commits
        paths = [
            f"{commit.path}/{table}" for commit in selected if table in commit.parts
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def commit_number() -> Column:
    """Return each row's commit number. Use directly on the output of `CommitFolder.read_all`."""
    path_pattern = f"/{_COMMIT_NAME_PATTERN}/[^/]+/[^/]+$"
    return regexp_extract("_metadata.file_path", path_pattern, 1).cast("long")


def _write_table(
    folder: OwnedFolder, name: str, table: DataFrame | Partitioned
) -> None:
    df, partition_by = (
        (table.rows, table.by) if isinstance(table, Partitioned) else (table, None)
    )
    # Use small splits for partitioned writes, because each task sorts all of its rows.
    with small_splits(df.sparkSession) if partition_by else nullcontext():
        df.write.options(**PARQUET_OPTIONS).parquet(
            f"{folder.path}/{name}", partitionBy=partition_by
        )
    folder.write_text(f"{name}/{_SCHEMA_FILE}", df.schema.json())
