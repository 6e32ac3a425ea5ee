"""Tables that support upserts by key on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, xxhash64
from pyspark.sql.types import StructType

from claimsieve.operators.bloom import BloomFilter
from claimsieve.operators.clustering import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    is_bucket_filter_exact,
    build_range_filter,
    build_bucket_filter,
    serial_bucket,
    with_bucket_field,
)
from claimsieve.sources.commits import Commit, CommitFolder, commit_number
from claimsieve.sources.workspace import fits_broadcast, materialize

_BASE_TABLE = "rows"
_COMPACTED_TABLE = "merged"
_UPDATES_TABLE = "updates"


class UpsertTable:
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Updates are compacted every `merge_every` versions, so a read never has to merge more than that
    many commits. The base table is rewritten only when the updates reach `rewrite_share` of its
    rows. Null is a valid key. Rows are clustered by the bucket expression `slot`, by default the
    number in their first key. A row that fails the SQL predicate `live` is a tombstone for its key.

    When the updated or requested keys are too large to broadcast, a Bloom filter keeps unrelated
    rows out of the join. Such a read is valid until the enclosing `scratch_scope` exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        live: str = "true",
        slot: Column | None = None,
        merge_every: int = 20,
        rewrite_share: float = 0.1,
    ) -> None:
        self._folder = CommitFolder(spark, folder)
        self._schema = with_bucket_field(schema)
        self._keys = keys
        self._live = live
        self._slot = serial_bucket(keys[0]) if slot is None else slot
        self._merge_every = merge_every
        self._rewrite_share = rewrite_share

    def next_version(self) -> int:
        """Return the version number of the next upsert, or 0 for a new table."""
        return self._folder.next_number()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`."""
        base, updates = self._stored(before)
        df = base.drop(BUCKET_COLUMN)
        if not updates.inputFiles() or fits_broadcast(updates) or fits_broadcast(base):
            return self._overlaid(df, updates)
        key_hash = self._key_hash(updates)
        candidates, unchanged = BloomFilter(updates, key_hash).split(df, key_hash)
        return unchanged.unionByName(self._overlaid(candidates, updates))

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but only for rows whose key or key prefix is in the stored table `keys`."""
        base, updates = self._stored(before)
        is_large = not (fits_broadcast(base) or fits_broadcast(keys))
        bucket_filter = build_bucket_filter(keys, self._slot)
        df = base.filter(bucket_filter).drop(BUCKET_COLUMN)
        updates = updates.filter(bucket_filter)
        if is_large and not is_bucket_filter_exact(keys):
            key_hash = self._key_hash(keys)
            df, _ = BloomFilter(keys, key_hash).split(df, key_hash)
            # Spark underestimates the size of a wide table's keys and would broadcast them.
            keys = keys.hint("merge")
            updates = updates.hint("merge")
        return self._join_keys(self._overlaid(df, updates), keys, "left_semi")

    def rows_in(self, ranges: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but pruned to bucket ranges `low` to `high`. A few extra rows may remain."""
        (base, updates), range_filter = self._stored(before), build_range_filter(ranges)
        return self._overlaid(
            base.filter(range_filter).drop(BUCKET_COLUMN), updates.filter(range_filter)
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, one per key. A version that is already committed is skipped."""
        version = self.next_version() if version is None else version
        if version % self._merge_every:
            bucketed = df.withColumn(BUCKET_COLUMN, self._slot).sortWithinPartitions(
                BUCKET_COLUMN
            )
            self._folder.commit({_UPDATES_TABLE: bucketed}, version)
        elif version >= self.next_version():
            table_name, df = self._merged(df, version) if version else (_BASE_TABLE, df)
            # A tombstone must be retained for as long as the deleted row is stored.
            retained = df.filter(self._live) if table_name == _BASE_TABLE else df
            self._folder.commit(
                {table_name: cluster_by_bucket(retained, self._slot)}, version
            )
            cutoff = version - self._merge_every
            self._folder.discard(
                cutoff, spared=_latest_version_commits(self._folder.commits(cutoff + 1))
            )

    def _merged(self, df: DataFrame, version: int) -> tuple[str, DataFrame]:
        """Merge rows into the earlier updates, or into the full table if a rewrite is due."""
        df, (base, updates) = materialize(df), self._stored(version)
        if updates.count() + df.count() >= self._rewrite_share * base.count():
            table_name = _BASE_TABLE
            existing = self.read(version)
        else:
            table_name = _COMPACTED_TABLE
            existing = self._newest(updates)
        return table_name, self._join_keys(existing, df, "left_anti").unionByName(df)

    def _overlaid(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        if not updates.inputFiles():
            return base
        latest = self._newest(updates).filter(self._live)
        return self._join_keys(base, updates, "left_anti").unionByName(latest)

    def _stored(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        """Return the latest base table and the subsequent updates, tagged with their `_version`."""
        commits = self._folder.commits()
        last_compaction = max(
            (c.number for c in commits if _UPDATES_TABLE not in c.parts), default=0
        )
        if before and before <= last_compaction - self._merge_every:
            raise FileNotFoundError(
                f"the versions before {before} are no longer stored"
            )
        snapshot = _latest_version_commits(
            [c for c in commits if before is None or c.number < before]
        )
        table_names = (_BASE_TABLE, _COMPACTED_TABLE, _UPDATES_TABLE)
        base, *deltas = [
            self._folder.read_all(name, self._schema, snapshot) for name in table_names
        ]
        compacted, updates = [
            df.withColumn("_version", commit_number()) for df in deltas
        ]
        return base, compacted.union(updates)

    def _newest(self, updates: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._keys).orderBy(desc("_version"))
        ranked = updates.withColumn("_age", row_number().over(newest_first))
        return ranked.filter(col("_age") == 1).drop("_version", "_age", BUCKET_COLUMN)

    def _key_hash(self, df: DataFrame) -> Column:
        """Hash the key columns present in `df`, cast to their types in the table schema."""
        key_fields = [self._schema[key] for key in self._keys if key in df.columns]
        return xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in key_fields]
        )

    def _join_keys(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        join_keys = [key for key in self._keys if key in right.columns]
        right_keys = right.select(
            *[col(key).alias(f"_other_{key}") for key in join_keys]
        )
        conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in join_keys]
        return left.join(right_keys, conditions, how)


class SumTable(UpsertTable):
    """Running sums per key. A key is deleted when its `count` column returns to zero."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        count: str,
        slot: Column | None = None,
    ) -> None:
        super().__init__(spark, folder, schema, keys, live=f"{count} != 0", slot=slot)

    def add(self, increments: DataFrame, version: int) -> None:
        """Apply signed increments, any number per key. Only affected keys are read and written."""
        if version < self.next_version():
            return
        sums = materialize(self._summed(increments))
        if version:
            sums = self._summed(self.rows_for(sums, before=version).unionByName(sums))
        self.upsert(sums, version)

    def _summed(self, df: DataFrame) -> DataFrame:
        measures = [
            name
            for name in self._schema.names
            if name not in (*self._keys, BUCKET_COLUMN)
        ]
        return df.groupBy(*self._keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )


def _latest_version_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the latest snapshot's commits: the base table, compacted updates and later updates."""
    snapshot = []
    for commit in commits:
        if _BASE_TABLE in commit.parts:
            snapshot = []
        elif _COMPACTED_TABLE in commit.parts:
            snapshot = [c for c in snapshot if _BASE_TABLE in c.parts]
        snapshot.append(commit)
    return snapshot
