"""Skew-resistant many-to-one lookup joins that never send all rows of a hot key to one task.

Spark broadcasts a table whose files fit within `spark.sql.autoBroadcastJoinThreshold`, so the input
rows are not shuffled. For larger tables, the rows are shuffled and hot keys are salted. Temporary
column names are generated to avoid collisions, so the input may have columns of any name.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, struct, when, xxhash64

from claimsieve.functions.measures import null_to_false
from claimsieve.functions.names import (
    TempColumnNames,
    named,
    columns_except,
    make_temp_column_names,
)
from claimsieve.operators.bloom import BloomFilter
from claimsieve.operators.salting import (
    HotKeys,
    deterministic_row_salt,
    shuffle_partitions,
)
from claimsieve.sources.workspace import (
    broadcastable_fraction,
    run_concurrently,
    fits_broadcast,
    materialize,
)

# A materialized table with one row per key, and its join key columns.
Lookup = tuple[DataFrame, Sequence[str]]

# A table's most frequently used keys are estimated from this fraction of the input rows, provided
# at least the same fraction of the table can be broadcast. The fill ratio leaves headroom below
# the broadcast limit, since a subset compresses less well than the full table.
_USAGE_SAMPLE_FRACTION = 0.05
_BROADCAST_FILL_RATIO = 0.8


def attach(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join `table`, a materialized table with one row per key, to append its non-key columns.

    Preserves all rows and the column order. Columns that also exist in `table` are replaced. If
    the table is large, the keys of `rows` are scanned one extra time to detect hot keys.
    """
    return attach_all(rows, (table, keys))


def matching(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Like `attach`, but use an inner join to keep only the rows whose key is in the table."""
    return attach_all(rows, (table, keys), how="inner")


def with_membership_flag(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    *,
    is_rare: bool = False,
) -> DataFrame:
    """Append `flag_col`: whether the row's key is in `members`, which must have unique keys.

    Set `is_rare` when few rows match, to avoid shuffling the rest; see `attach_rare`.
    """
    join_fn = attach_rare if is_rare else attach_all
    return join_fn(rows, membership_lookup(members, key, flag_col)).withColumn(
        flag_col, null_to_false(flag_col)
    )


def attach_all(rows: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Like `attach`, for several tables in sequence. Prefer this to chaining calls.

    Hot keys are then detected before any join, while rows are still identifiable by file position.
    """
    return _join_all(rows, lookups, how)


def attach_rare(
    rows: DataFrame, rare: Lookup, *, after: Sequence[Lookup] = ()
) -> DataFrame:
    """Like `attach_all(rows, *after, rare)`, for wide rows of which few match the `rare` table.

    The rows are shuffled at most once, but may be scanned several times. If the rare table is
    large, a Bloom filter of its keys rules out most rows without a shuffle, and only the rest are
    joined. If other tables are large, the distinct key combinations are looked up first, and the
    rows are joined with that result. The Bloom filter keeps the number of combinations low, since
    the rare key is set to null for rows that cannot match.

    If `after` has a single large table, its most frequently used entries are still broadcast. The
    fraction of shuffled rows therefore rises gradually as that table outgrows the broadcast limit,
    instead of jumping to a full shuffle.
    """
    lookups = [*after, rare]
    is_large = [not (rows.isStreaming or fits_broadcast(table)) for table, _ in lookups]
    small_lookups = [
        lookup for lookup, needs_shuffle in zip(lookups, is_large) if not needs_shuffle
    ]
    large_lookups = [
        lookup for lookup, needs_shuffle in zip(after, is_large) if needs_shuffle
    ]
    broadcast_df = (
        _select_broadcast_entries(rows, *large_lookups[0])
        if len(large_lookups) == 1
        else None
    )
    if broadcast_df is None and not is_large[-1] and len(large_lookups) <= 1:
        return attach_all(rows, *lookups)

    temp_names = TempColumnNames(rows, *[table for table, _ in lookups])
    value_cols = _lookup_value_columns(lookups)
    row_salt_col = temp_names.new("origin")
    may_match_col = temp_names.new("may_match")
    joined_df = rows.withColumn(row_salt_col, deterministic_row_salt(rows)).drop(
        *value_cols
    )
    table, keys = rare
    if is_large[-1]:
        key_hash = _key_hash(rows, table, keys)
        joined_df = BloomFilter(table, key_hash).probe(
            joined_df, key_hash, may_match_col
        )
    if broadcast_df is not None:
        in_broadcast_col = temp_names.new("is_common")
        flagged_df = attach(
            joined_df,
            broadcast_df.withColumn(in_broadcast_col, lit(True)),
            *large_lookups[0][1],
        )
        is_resolved = (
            null_to_false(in_broadcast_col) & ~col(may_match_col)
            if is_large[-1]
            else null_to_false(in_broadcast_col)
        )
        resolved_df = flagged_df.filter(is_resolved)
        joined_df = flagged_df.filter(~is_resolved).drop(*value_cols)
    if is_large[-1] and large_lookups:
        key_aliases = {key: temp_names.new("rare_key") for key in keys}
        joined_df = joined_df.withColumns(
            {key_aliases[k]: when(col(may_match_col), col(k)) for k in keys}
        )
        large_lookups.append(
            (table.withColumnsRenamed(key_aliases), list(key_aliases.values()))
        )
    if len(large_lookups) > 1:
        joined_df = _join_on_composite_key(
            joined_df, large_lookups, row_salt_col, temp_names.new("combination")
        )
    elif large_lookups:
        joined_df = _join_all(joined_df, large_lookups, "left", row_salt_col)
    else:
        candidates_df = _join_all(
            joined_df.filter(may_match_col), [rare], "left", row_salt_col
        )
        joined_df = candidates_df.unionByName(
            joined_df.filter(~col(may_match_col)), allowMissingColumns=True
        )
    if broadcast_df is not None:
        joined_df = joined_df.unionByName(resolved_df, allowMissingColumns=True)
    input_cols = columns_except(rows.drop(*value_cols))
    return attach_all(joined_df, *small_lookups).select(
        *input_cols, *map(named, value_cols)
    )


def attach_sparse(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Like `attach_all`, for tables that each match few rows. Pass the most selective table first.

    A row enters the join chain at the first large table whose Bloom filter it passes, and is not
    shuffled at all if it passes none. Each large table adds one scan of the rows.
    """
    is_large = [not fits_broadcast(table) for table, _ in lookups]
    small_lookups = [
        lookup for lookup, needs_shuffle in zip(lookups, is_large) if not needs_shuffle
    ]
    if not any(is_large):
        return attach_all(rows, *lookups)
    temp_names = TempColumnNames(rows, *[table for table, _ in lookups])
    value_cols = _lookup_value_columns(lookups)
    row_salt_col = temp_names.new("origin")
    remaining_df = _join_all(
        rows.withColumn(row_salt_col, deterministic_row_salt(rows)),
        small_lookups,
        "left",
        row_salt_col,
    )

    large_lookups = list(itertools.compress(lookups, is_large))
    key_hashes = [_key_hash(rows, *lookup) for lookup in large_lookups]
    filters_and_hot_keys = run_concurrently(
        rows.sparkSession,
        *[
            functools.partial(BloomFilter, table, hash_expr)
            for (table, _), hash_expr in zip(large_lookups, key_hashes)
        ],
        *[functools.partial(HotKeys.find, rows, hash_expr) for hash_expr in key_hashes],
    )
    remaining_df = remaining_df.drop(*_lookup_value_columns(large_lookups))
    joined_df = None
    for lookup, key_hash, bloom_filter, hot_keys in zip(
        large_lookups,
        key_hashes,
        filters_and_hot_keys,
        filters_and_hot_keys[len(large_lookups) :],
    ):
        candidates_df, remaining_df = bloom_filter.split(remaining_df, key_hash)
        if joined_df is not None:
            candidates_df = joined_df.unionByName(
                candidates_df, allowMissingColumns=True
            )
        joined_df = _join_one(candidates_df, lookup, hot_keys, row_salt_col, "left")
    joined_df = joined_df.unionByName(remaining_df, allowMissingColumns=True)
    return joined_df.select(
        *columns_except(rows.drop(*value_cols)), *map(named, value_cols)
    )


@contextmanager
def repeated_matching(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function equivalent to `matching(rows, table, key)`, for joining tables in a loop.

    The materialized rows are partitioned and sorted once, so only the tables are shuffled, unless
    they were just grouped by the key. Rows with hot keys are distributed evenly and use a broadcast
    join with their few table entries, which requires scanning each table twice. Partitions lost
    with an executor are recomputed from the materialized rows. The join key must have the same
    type on both sides.
    """
    if fits_broadcast(rows):
        yield lambda table: matching(rows, table, key)
        return
    num_partitions = shuffle_partitions(rows)
    cached_dfs = []
    if hot_keys := HotKeys.find(rows, xxhash64(key)):
        [row_salt_col] = make_temp_column_names(rows, "origin")
        hot_df = hot_keys.rows_of(
            rows.withColumn(row_salt_col, deterministic_row_salt(rows))
        )
        cached_dfs.append(
            rebalanced_df := hot_df.repartition(num_partitions, row_salt_col).drop(
                row_salt_col
            )
        )
        rows = hot_keys.other_rows(rows)
    cached_dfs.append(
        sorted_df := rows.repartition(num_partitions, key).sortWithinPartitions(key)
    )

    def join_table(table: DataFrame) -> DataFrame:
        matched_df = sorted_df.join(table, key)
        if not hot_keys:
            return matched_df
        return matched_df.unionByName(
            rebalanced_df.join(broadcast(hot_keys.rows_of(table)), key)
        )

    for df in cached_dfs:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        yield join_table
    finally:
        for df in cached_dfs:
            df.unpersist()


def membership_lookup(members: DataFrame, key: str, flag_col: str) -> Lookup:
    """Build a lookup that sets `flag_col` to true for keys in `members`, and null otherwise."""
    return members.select(key, lit(True).alias(flag_col)), [key]


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct keys as a table for `matching` or `with_membership_flag`."""
    return materialize(rows.select(key).distinct())


def _join_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    how: str,
    row_salt_col: str | None = None,
) -> DataFrame:
    """Join each table in turn. `row_salt_col` names the `deterministic_row_salt` column, if any."""
    skew_checks = [
        functools.partial(_find_hot_keys, rows, *lookup) for lookup in lookups
    ]
    hot_keys_per_lookup = run_concurrently(rows.sparkSession, *skew_checks)
    joined_df = rows
    temp_names = TempColumnNames(rows, *[table for table, _ in lookups])
    if row_salt_col is None and any(hot_keys_per_lookup):
        row_salt_col = temp_names.new("origin")
        joined_df = rows.withColumn(row_salt_col, deterministic_row_salt(rows))
    joined_df = joined_df.drop(*_lookup_value_columns(lookups))
    for lookup, hot_keys in zip(lookups, hot_keys_per_lookup):
        joined_df = _join_one(joined_df, lookup, hot_keys, row_salt_col, how)
    return joined_df.drop(*temp_names.given)


def _join_one(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys: HotKeys | None,
    row_salt_col: str | None,
    how: str,
) -> DataFrame:
    table, keys = lookup
    temp_names = TempColumnNames(rows, table)
    if hot_keys:
        keys = [*keys, salt_col := temp_names.new("salt")]
        rows = hot_keys.one_salt(rows, row_salt_col, salt_col)
        table = hot_keys.every_salt(table, salt_col)
    key_aliases = {key: temp_names.new("lookup_key") for key in keys}
    join_condition = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *temp_names.given
    )


def _join_on_composite_key(
    rows: DataFrame, lookups: Sequence[Lookup], row_salt_col: str, composite_key: str
) -> DataFrame:
    """Join several tables at once on a struct of all their keys, whose fields compare null-safely."""
    keys = list(dict.fromkeys(key for _, lookup_keys in lookups for key in lookup_keys))
    enriched_keys = attach_all(materialize(rows.select(*keys).distinct()), *lookups)
    table = materialize(
        enriched_keys.withColumn(composite_key, struct(*keys)).drop(*keys)
    )
    rows = rows.withColumn(composite_key, struct(*keys))
    return _join_all(rows, [(table, [composite_key])], "left", row_salt_col)


def _select_broadcast_entries(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Materialize the most frequently used table entries that fit in a broadcast, if worthwhile.

    Frequencies are estimated from a sample of the rows. The selection does not affect join results.
    """
    if (fraction := broadcastable_fraction(table)) < _USAGE_SAMPLE_FRACTION:
        return None
    key_hash, [hash_col] = _key_hash(rows, table, keys), make_temp_column_names(
        table, "key_hash"
    )
    sample_df = rows.select(key_hash.alias(hash_col)).sample(
        _USAGE_SAMPLE_FRACTION, seed=0
    )
    key_counts = materialize(sample_df.groupBy(hash_col).agg(count("*").alias("uses")))
    # Safe to collect: a sample of n rows has at most about sqrt(2n) distinct key frequencies.
    histogram = sorted(key_counts.groupBy("uses").count().collect(), reverse=True)
    cumulative_counts = itertools.accumulate(num_keys for _, num_keys in histogram)
    capacity = _BROADCAST_FILL_RATIO * fraction * table.count()
    if not (
        top_frequencies := [
            freq
            for (freq, _), num_keys in zip(histogram, cumulative_counts)
            if num_keys <= capacity
        ]
    ):
        return None
    frequent_keys = key_counts.filter(col("uses") >= min(top_frequencies)).select(
        hash_col
    )
    broadcast_df = materialize(
        table.join(frequent_keys, key_hash == col(hash_col), "left_semi").repartition(1)
    )
    return broadcast_df if fits_broadcast(broadcast_df) else None


def _lookup_value_columns(lookups: Sequence[Lookup]) -> list[str]:
    return [
        name for table, keys in lookups for name in table.columns if name not in keys
    ]


def _find_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    if rows.isStreaming or fits_broadcast(table):
        return None
    return HotKeys.find(rows, _key_hash(rows, table, keys))


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common types, so both sides hash identically."""
    fields = rows.select(*keys).union(table.select(*keys)).schema
    return xxhash64(
        *[col(key).cast(field.dataType) for key, field in zip(keys, fields)]
    )
